-- Per-company rating history statistics.
SELECT company_id,
       count(rating) AS rating_updates,
       count(DISTINCT rating) AS unique_ratings,
       min(date) AS first_rating_date,
       max(date) AS last_rating_date,
       CAST(max(date) - min(date) AS INTEGER) AS rating_history_days,
       count(rating) / NULLIF(CAST(max(date) - min(date) AS DOUBLE), 0) AS rating_change_frequency
FROM credit_ratings
GROUP BY company_id
