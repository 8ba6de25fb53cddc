-- Each company's latest non-NULL rating: greatest date, then greatest action_id.
SELECT company_id, rating, date, action_id
FROM (SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY date DESC, action_id DESC) AS rn
      FROM credit_ratings WHERE rating IS NOT NULL)
WHERE rn = 1
