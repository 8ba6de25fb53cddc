-- The 1,000 most frequent non-stop-word terms of the company documents, with document
-- frequency and IDF; documents are the distinct companies (empty without articles).
WITH docs AS (SELECT DISTINCT company_id FROM companies),
a AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY article_id) AS k FROM news_articles) WHERE k = 1),
t AS (
  SELECT a.company_id, unnest(regexp_extract_all(lower(coalesce(a.text, '')), '[\pL\pN_]{2,}')) AS term
  FROM a WHERE a.company_id IN (SELECT company_id FROM docs)),
kept AS (
  SELECT * FROM t WHERE term NOT IN ('a','an','and','are','as','at','be','but','by','for','from','in',
    'is','it','its','of','on','or','that','the','their','this','to','was','were','which','while','with')),
per_term AS (
  SELECT term, count(*) AS total_count, count(DISTINCT company_id) AS doc_freq FROM kept GROUP BY term),
top AS (SELECT * FROM per_term ORDER BY total_count DESC, term COLLATE "binary" LIMIT 1000)
SELECT term, CAST(row_number() OVER (ORDER BY term COLLATE "binary") - 1 AS INTEGER) AS term_index,
       total_count, doc_freq,
       ln((1 + (SELECT count(*) FROM docs)) / (1 + doc_freq)) + 1 AS idf
FROM top
