-- Each distinct company's average news sentiment and its clipped adjustment (0 without news).
WITH l AS (
  SELECT DISTINCT article_id, logit_negative AS a, logit_neutral AS b, logit_positive AS c
  FROM sentiment_logits
  WHERE logit_negative IS NOT NULL AND logit_neutral IS NOT NULL AND logit_positive IS NOT NULL),
p AS (
  SELECT article_id, exp(a - greatest(a, b, c)) AS ea, exp(b - greatest(a, b, c)) AS eb,
         exp(c - greatest(a, b, c)) AS ec FROM l),
lab AS (
  SELECT article_id,
         CASE WHEN ea / (ea + eb + ec) >= eb / (ea + eb + ec) AND ea / (ea + eb + ec) >= ec / (ea + eb + ec) THEN -1.0
              WHEN eb / (ea + eb + ec) >= ec / (ea + eb + ec) THEN 0.0 ELSE 1.0 END AS v
  FROM p),
sent AS (
  SELECT o.company_id, avg(v) AS avg_sentiment
  FROM lab JOIN (SELECT DISTINCT article_id, company_id FROM news_articles) AS o USING (article_id)
  GROUP BY o.company_id)
SELECT c.company_id, se.avg_sentiment,
       CASE WHEN se.avg_sentiment IS NULL THEN 0.0
            WHEN isnan(se.avg_sentiment) THEN se.avg_sentiment
            ELSE sign(se.avg_sentiment) * least(abs(se.avg_sentiment), 2.0) END AS sentiment_adjustment
FROM (SELECT DISTINCT company_id FROM companies) AS c LEFT JOIN sent AS se USING (company_id)
