-- Each distinct metrics row with its company's rating history statistics.
WITH h AS (
  SELECT company_id, count(rating) AS rating_updates, count(DISTINCT rating) AS unique_ratings,
         min(date) AS first_rating_date, max(date) AS last_rating_date,
         CAST(max(date) - min(date) AS INTEGER) AS rating_history_days,
         count(rating) / NULLIF(CAST(max(date) - min(date) AS DOUBLE), 0) AS rating_change_frequency
  FROM credit_ratings GROUP BY company_id)
SELECT m.company_id, m.date, h.rating_updates, h.unique_ratings, h.first_rating_date,
       h.last_rating_date, h.rating_history_days, h.rating_change_frequency
FROM (SELECT DISTINCT company_id, date FROM financial_metrics) AS m
LEFT JOIN h USING (company_id)
