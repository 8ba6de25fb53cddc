-- Per-company sentiment features from deduplicated, fully scored logits.
WITH l AS (
  SELECT DISTINCT article_id, logit_negative AS a, logit_neutral AS b, logit_positive AS c
  FROM sentiment_logits
  WHERE logit_negative IS NOT NULL AND logit_neutral IS NOT NULL AND logit_positive IS NOT NULL),
p AS (
  SELECT article_id,
         exp(a - greatest(a, b, c)) / (exp(a - greatest(a, b, c)) + exp(b - greatest(a, b, c)) + exp(c - greatest(a, b, c))) AS pn,
         exp(b - greatest(a, b, c)) / (exp(a - greatest(a, b, c)) + exp(b - greatest(a, b, c)) + exp(c - greatest(a, b, c))) AS pu,
         exp(c - greatest(a, b, c)) / (exp(a - greatest(a, b, c)) + exp(b - greatest(a, b, c)) + exp(c - greatest(a, b, c))) AS pp
  FROM l),
lab AS (
  SELECT article_id,
         CASE WHEN pn >= pu AND pn >= pp THEN -1.0 WHEN pu >= pp THEN 0.0 ELSE 1.0 END AS v,
         greatest(pn, pu, pp) AS conf
  FROM p),
owners AS (SELECT DISTINCT article_id, company_id FROM news_articles)
SELECT o.company_id, count(*) AS n_scored, avg(v) AS avg_sentiment, stddev_pop(v) AS sentiment_std,
       avg(CASE WHEN v = 1.0 THEN 1.0 ELSE 0.0 END) AS positive_ratio,
       avg(CASE WHEN v = -1.0 THEN 1.0 ELSE 0.0 END) AS negative_ratio,
       avg(conf) AS avg_confidence
FROM lab JOIN owners AS o USING (article_id)
GROUP BY o.company_id
