-- Days since the company's previous distinct metrics date.
SELECT company_id, date,
       CAST(date - lag(date) OVER (PARTITION BY company_id ORDER BY date) AS INTEGER) AS days_since_update
FROM (SELECT DISTINCT company_id, date FROM financial_metrics)
