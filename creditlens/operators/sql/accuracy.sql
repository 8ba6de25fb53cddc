-- Accuracy of stored predictions against each company's latest rating, per model version.
WITH latest AS (
  SELECT company_id, rating
  FROM (SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY date DESC, action_id DESC) AS rn
        FROM credit_ratings WHERE rating IS NOT NULL)
  WHERE rn = 1)
SELECT p.model_version, count(*) AS n,
       sum(CASE WHEN p.predicted_rating = l.rating THEN 1 ELSE 0 END) AS correct,
       sum(CASE WHEN p.predicted_rating = l.rating THEN 1 ELSE 0 END) / count(*) AS accuracy
FROM rating_predictions AS p JOIN latest AS l USING (company_id)
WHERE p.predicted_rating IS NOT NULL
GROUP BY p.model_version
