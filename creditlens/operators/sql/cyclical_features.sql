-- Sine and cosine of month and weekday (Monday 0) of each distinct metrics date.
SELECT company_id, date,
       sin(2 * pi() * month(date) / 12) AS month_sin, cos(2 * pi() * month(date) / 12) AS month_cos,
       sin(2 * pi() * (isodow(date) - 1) / 7) AS day_sin, cos(2 * pi() * (isodow(date) - 1) / 7) AS day_cos
FROM (SELECT DISTINCT company_id, date FROM financial_metrics)
