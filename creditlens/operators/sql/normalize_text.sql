-- One cleaned document per company: distinct articles in article_id order, texts joined by
-- a space (NULL as empty), lower-cased, white-space runs collapsed to one space, trimmed.
WITH a AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY article_id) AS k FROM news_articles) WHERE k = 1),
d AS (
  SELECT company_id, string_agg(coalesce(text, ''), ' ' ORDER BY article_id) AS joined
  FROM a GROUP BY company_id)
SELECT company_id,
       regexp_replace(
         regexp_replace(lower(joined), '[\t\n\x0b\f\r \x1c-\x1f\x85\pZ]+', ' ', 'g'),
         '^ | $', '', 'g') AS document
FROM d
