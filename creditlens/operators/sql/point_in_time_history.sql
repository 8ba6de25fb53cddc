-- Rating history of each distinct metrics row from the company's actions dated strictly before it.
WITH m AS (SELECT DISTINCT company_id, date FROM financial_metrics),
j AS (
  SELECT m.company_id, m.date AS point, r.date AS adate, r.rating, r.action_id
  FROM m JOIN credit_ratings AS r ON r.company_id = m.company_id AND r.date < m.date),
agg AS (
  SELECT company_id, point, count(rating) AS rating_updates, count(DISTINCT rating) AS unique_ratings,
         min(adate) AS first_rating_date, max(adate) AS last_rating_date,
         CAST(max(adate) - min(adate) AS INTEGER) AS rating_history_days,
         count(rating) / NULLIF(CAST(max(adate) - min(adate) AS DOUBLE), 0) AS rating_change_frequency
  FROM j GROUP BY company_id, point),
prior AS (
  SELECT company_id, point, rating AS prior_rating
  FROM (SELECT *, row_number() OVER (PARTITION BY company_id, point ORDER BY adate DESC, action_id DESC) AS rn
        FROM j WHERE rating IS NOT NULL) WHERE rn = 1)
SELECT m.company_id, m.date, coalesce(a.rating_updates, 0) AS rating_updates,
       coalesce(a.unique_ratings, 0) AS unique_ratings, a.first_rating_date, a.last_rating_date,
       a.rating_history_days, a.rating_change_frequency, p.prior_rating
FROM m
LEFT JOIN agg AS a ON a.company_id = m.company_id AND a.point = m.date
LEFT JOIN prior AS p ON p.company_id = m.company_id AND p.point = m.date
