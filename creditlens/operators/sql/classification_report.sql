-- Per model version and class: precision, recall, F1 and support, plus macro and weighted means.
WITH latest AS (
  SELECT company_id, rating
  FROM (SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY date DESC, action_id DESC) AS rn
        FROM credit_ratings WHERE rating IS NOT NULL)
  WHERE rn = 1),
pairs AS (
  SELECT p.model_version, l.rating AS t, p.predicted_rating AS pr
  FROM rating_predictions AS p JOIN latest AS l USING (company_id)
  WHERE p.predicted_rating IS NOT NULL),
classes AS (SELECT DISTINCT model_version, t AS label FROM pairs
            UNION SELECT DISTINCT model_version, pr FROM pairs),
per AS (
  SELECT c.model_version, c.label,
         (SELECT count(*) FROM pairs q WHERE q.model_version = c.model_version AND q.t = c.label AND q.pr = c.label) AS tp,
         (SELECT count(*) FROM pairs q WHERE q.model_version = c.model_version AND q.pr = c.label) AS np,
         (SELECT count(*) FROM pairs q WHERE q.model_version = c.model_version AND q.t = c.label) AS support
  FROM classes AS c),
m AS (
  SELECT model_version, label, support,
         CASE WHEN np = 0 THEN 0.0 ELSE tp / np END AS precision,
         CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS recall
  FROM per),
f AS (
  SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
  FROM m)
SELECT model_version, label, precision, recall, f1, support FROM f
UNION ALL
SELECT model_version, 'macro avg', avg(precision), avg(recall), avg(f1), sum(support) FROM f GROUP BY 1
UNION ALL
SELECT model_version, 'weighted avg', sum(precision * support) / sum(support),
       sum(recall * support) / sum(support), sum(f1 * support) / sum(support), sum(support)
FROM f GROUP BY 1
