-- Calendar parts of each distinct metrics date, Monday as 0.
SELECT DISTINCT company_id, date,
       CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(quarter(date) AS INTEGER) AS quarter, CAST(isodow(date) - 1 AS INTEGER) AS dayofweek
FROM financial_metrics
