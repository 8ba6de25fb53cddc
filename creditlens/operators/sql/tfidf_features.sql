-- L2-normalised TF-IDF weights of each company document over the fitted vocabulary, long form.
WITH docs AS (SELECT DISTINCT company_id FROM companies),
a AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY article_id) AS k FROM news_articles) WHERE k = 1),
t AS (
  SELECT a.company_id, unnest(regexp_extract_all(lower(coalesce(a.text, '')), '[\pL\pN_]{2,}')) AS term
  FROM a WHERE a.company_id IN (SELECT company_id FROM docs)),
kept AS (
  SELECT * FROM t WHERE term NOT IN ('a','an','and','are','as','at','be','but','by','for','from','in',
    'is','it','its','of','on','or','that','the','their','this','to','was','were','which','while','with')),
tf AS (SELECT company_id, term, count(*) AS cnt FROM kept GROUP BY 1, 2),
per_term AS (SELECT term, sum(cnt) AS total_count, count(*) AS doc_freq FROM tf GROUP BY term),
top AS (SELECT * FROM per_term ORDER BY total_count DESC, term COLLATE "binary" LIMIT 1000),
vocab AS (
  SELECT term, CAST(row_number() OVER (ORDER BY term COLLATE "binary") - 1 AS INTEGER) AS term_index,
         ln((1 + (SELECT count(*) FROM docs)) / (1 + doc_freq)) + 1 AS idf
  FROM top),
raw AS (SELECT tf.company_id, v.term, v.term_index, tf.cnt * v.idf AS raw FROM tf JOIN vocab AS v USING (term))
SELECT company_id, term, term_index, raw / sqrt(sum(raw * raw) OVER (PARTITION BY company_id)) AS weight
FROM raw
