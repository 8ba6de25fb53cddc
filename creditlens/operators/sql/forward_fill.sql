-- Each company's last known value carried forward in date order (NaN counts as missing).
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY company_id, date) AS k
                          FROM financial_metrics) WHERE k = 1)
SELECT company_id, date, last_value(CASE WHEN NOT isnan(revenue) THEN revenue END IGNORE NULLS) OVER w AS revenue, last_value(CASE WHEN NOT isnan(debt_ratio) THEN debt_ratio END IGNORE NULLS) OVER w AS debt_ratio, last_value(CASE WHEN NOT isnan(current_ratio) THEN current_ratio END IGNORE NULLS) OVER w AS current_ratio, last_value(CASE WHEN NOT isnan(quick_ratio) THEN quick_ratio END IGNORE NULLS) OVER w AS quick_ratio, last_value(CASE WHEN NOT isnan(roa) THEN roa END IGNORE NULLS) OVER w AS roa, last_value(CASE WHEN NOT isnan(roe) THEN roe END IGNORE NULLS) OVER w AS roe, last_value(CASE WHEN NOT isnan(operating_margin) THEN operating_margin END IGNORE NULLS) OVER w AS operating_margin
FROM d WINDOW w AS (PARTITION BY company_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
