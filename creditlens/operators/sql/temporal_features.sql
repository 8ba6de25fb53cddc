-- Calendar parts, cyclical encodings and days since the previous row, per distinct metrics date.
SELECT company_id, date,
       CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(quarter(date) AS INTEGER) AS quarter, CAST(isodow(date) - 1 AS INTEGER) AS dayofweek,
       sin(2 * pi() * month(date) / 12) AS month_sin, cos(2 * pi() * month(date) / 12) AS month_cos,
       sin(2 * pi() * (isodow(date) - 1) / 7) AS day_sin, cos(2 * pi() * (isodow(date) - 1) / 7) AS day_cos,
       CAST(date - lag(date) OVER (PARTITION BY company_id ORDER BY date) AS INTEGER) AS days_since_update
FROM (SELECT DISTINCT company_id, date FROM financial_metrics)
