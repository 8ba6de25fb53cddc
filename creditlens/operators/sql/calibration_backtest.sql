-- Mean distance to the true rating before and after calibration with the market of the prediction's day.
WITH s AS (SELECT ['AAA','AA+','AA','AA-','A+','A','A-','BBB+','BBB','BBB-','BB+','BB','BB-','B+','B','B-','CCC+','CCC','CCC-','CC','C','D'] AS scale),
truth AS (SELECT company_id, arg_max(rating, (date, action_id)) AS rating FROM credit_ratings
          WHERE rating IS NOT NULL GROUP BY company_id),
p AS (
  SELECT p.prediction_id, p.model_version, p.company_id, CAST(p.scored_at AS DATE) AS day,
         list_position(scale, p.predicted_rating) - 1 AS i, list_position(scale, t.rating) - 1 AS t
  FROM rating_predictions AS p JOIN truth AS t USING (company_id), s
  WHERE list_contains(scale, p.predicted_rating) AND list_contains(scale, t.rating)),
seen AS (
  SELECT p.prediction_id, h.indicator, arg_max(h.value, (h.date, h.reading_id)) AS value
  FROM p JOIN market_history AS h ON h.date <= p.day AND h.value IS NOT NULL
  GROUP BY p.prediction_id, h.indicator),
market AS (
  SELECT prediction_id, sum(CASE indicator WHEN 'economic_growth' THEN 0.4 ELSE 0.3 END * value) AS market
  FROM seen WHERE indicator IN ('market_volatility', 'interest_rates', 'economic_growth') GROUP BY prediction_id),
industry AS (
  SELECT company_id, any_value(factor) AS factor
  FROM companies JOIN (SELECT industry, arg_max(adjustment_factor, entry_no) AS factor
                       FROM industry_adjustments GROUP BY industry) USING (industry)
  GROUP BY company_id),
errors AS (
  SELECT model_version, abs(i - t) AS before,
         abs(least(greatest(trunc(i + coalesce(factor, 1.0) + coalesce(market, 1.0)), 0), 21) - t) AS after
  FROM p LEFT JOIN market USING (prediction_id) LEFT JOIN industry USING (company_id))
SELECT model_version, count(*) AS n, avg(before) AS error_before, avg(after) AS error_after,
       count(*) FILTER (after < before) AS closer, count(*) FILTER (after > before) AS further,
       count(*) FILTER (after = before) AS unchanged
FROM errors GROUP BY model_version
