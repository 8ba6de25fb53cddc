-- Rows of the source tables by the first reason to set them aside.
WITH s AS (SELECT ['AAA','AA+','AA','AA-','A+','A','A-','BBB+','BBB','BBB-','BB+','BB','BB-','B+','B','B-','CCC+','CCC','CCC-','CC','C','D'] AS scale),
known AS (SELECT DISTINCT company_id FROM companies),
rows AS (
  SELECT 'companies' AS table_name, copies, company_id IN (FROM known) AS known, false AS unusable
  FROM (SELECT *, count(*) AS copies FROM companies GROUP BY ALL), s
  UNION ALL SELECT 'news_articles' AS table_name, copies, company_id IN (FROM known) AS known, false AS unusable
  FROM (SELECT *, count(*) AS copies FROM news_articles GROUP BY ALL), s
  UNION ALL SELECT 'financial_metrics' AS table_name, copies, company_id IN (FROM known) AS known, false AS unusable
  FROM (SELECT *, count(*) AS copies FROM financial_metrics GROUP BY ALL), s
  UNION ALL SELECT 'credit_ratings' AS table_name, copies, company_id IN (FROM known) AS known, coalesce(NOT list_contains(scale, rating), true) AS unusable
  FROM (SELECT *, count(*) AS copies FROM credit_ratings GROUP BY ALL), s)
SELECT table_name, CASE WHEN NOT known THEN 'unknown company' WHEN unusable THEN 'unusable rating' ELSE 'ok' END AS status,
       count(*) AS row_count
FROM rows GROUP BY ALL
UNION ALL
SELECT table_name, 'repeat', CAST(sum(copies - 1) AS BIGINT) FROM rows WHERE copies > 1 GROUP BY table_name
