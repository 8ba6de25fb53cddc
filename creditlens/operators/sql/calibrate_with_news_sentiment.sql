-- Every stored prediction moved by industry, market and the company's clipped news sentiment.
WITH adj AS (
  SELECT industry, adjustment_factor
  FROM (SELECT *, row_number() OVER (PARTITION BY industry ORDER BY entry_no DESC) AS rn
        FROM industry_adjustments)
  WHERE rn = 1),
mkt AS (
  SELECT CASE WHEN count(*) = 0 THEN 1.0 ELSE
           0.3 * coalesce(max(value) FILTER (WHERE indicator = 'market_volatility'), 0.0)
           + 0.3 * coalesce(max(value) FILTER (WHERE indicator = 'interest_rates'), 0.0)
           + 0.4 * coalesce(max(value) FILTER (WHERE indicator = 'economic_growth'), 0.0) END AS market
  FROM market_conditions),
comp AS (SELECT DISTINCT company_id, industry FROM companies),
l AS (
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
  GROUP BY o.company_id),
base AS (
  SELECT p.prediction_id, p.company_id, p.predicted_rating AS original_rating,
         coalesce(a.adjustment_factor, 1.0) AS industry, m.market,
         CASE WHEN se.avg_sentiment IS NULL THEN 0.0
              WHEN isnan(se.avg_sentiment) THEN se.avg_sentiment
              ELSE sign(se.avg_sentiment) * least(abs(se.avg_sentiment), 2.0) END AS sentiment
  FROM rating_predictions AS p
  LEFT JOIN comp AS c USING (company_id)
  LEFT JOIN adj AS a ON a.industry = c.industry
  LEFT JOIN sent AS se USING (company_id)
  CROSS JOIN mkt AS m),
scored AS (SELECT *, (industry + market) + sentiment AS total, ['AAA','AA+','AA','AA-','A+','A','A-','BBB+','BBB','BBB-','BB+','BB','BB-','B+','B','B-','CCC+','CCC','CCC-','CC','C','D'] AS s FROM base)
SELECT prediction_id, company_id, original_rating, CASE WHEN coalesce(list_position(s, original_rating), 0) = 0 OR isnan(total) THEN original_rating
            ELSE s[CAST(least(greatest(trunc(list_position(s, original_rating) - 1 + total), 0), 21) AS INTEGER) + 1]
       END AS calibrated_rating,
       industry, market, sentiment, total
FROM scored
