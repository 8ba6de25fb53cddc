-- Numeric model input of each labelled company: prepared newest metrics, category codes,
-- date features of that quarter and rating history from actions before the label date.
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY company_id, date) AS k
                          FROM financial_metrics) WHERE k = 1),
r AS (SELECT *, CASE WHEN 1.0 - debt_ratio <> 0 THEN debt_ratio / (1.0 - debt_ratio) END AS debt_to_equity,
             CASE WHEN debt_ratio <> 0 THEN operating_margin / debt_ratio END AS interest_coverage FROM d),
c AS (SELECT company_id, date, CASE WHEN isnan(revenue) OR isinf(revenue) THEN NULL ELSE revenue END AS revenue, CASE WHEN isnan(debt_ratio) OR isinf(debt_ratio) THEN NULL ELSE debt_ratio END AS debt_ratio, CASE WHEN isnan(current_ratio) OR isinf(current_ratio) THEN NULL ELSE current_ratio END AS current_ratio, CASE WHEN isnan(quick_ratio) OR isinf(quick_ratio) THEN NULL ELSE quick_ratio END AS quick_ratio, CASE WHEN isnan(roa) OR isinf(roa) THEN NULL ELSE roa END AS roa, CASE WHEN isnan(roe) OR isinf(roe) THEN NULL ELSE roe END AS roe, CASE WHEN isnan(operating_margin) OR isinf(operating_margin) THEN NULL ELSE operating_margin END AS operating_margin, CASE WHEN isnan(ebitda_margin) OR isinf(ebitda_margin) THEN NULL ELSE ebitda_margin END AS ebitda_margin, CASE WHEN isnan(net_profit_margin) OR isinf(net_profit_margin) THEN NULL ELSE net_profit_margin END AS net_profit_margin, CASE WHEN isnan(asset_turnover) OR isinf(asset_turnover) THEN NULL ELSE asset_turnover END AS asset_turnover, CASE WHEN isnan(debt_to_equity) OR isinf(debt_to_equity) THEN NULL ELSE debt_to_equity END AS debt_to_equity, CASE WHEN isnan(interest_coverage) OR isinf(interest_coverage) THEN NULL ELSE interest_coverage END AS interest_coverage FROM r),
ff AS (SELECT company_id, date, last_value(revenue IGNORE NULLS) OVER w AS revenue, last_value(debt_ratio IGNORE NULLS) OVER w AS debt_ratio, last_value(current_ratio IGNORE NULLS) OVER w AS current_ratio, last_value(quick_ratio IGNORE NULLS) OVER w AS quick_ratio, last_value(roa IGNORE NULLS) OVER w AS roa, last_value(roe IGNORE NULLS) OVER w AS roe, last_value(operating_margin IGNORE NULLS) OVER w AS operating_margin, ebitda_margin, net_profit_margin, asset_turnover, debt_to_equity, interest_coverage FROM c WINDOW w AS (PARTITION BY company_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
m AS (SELECT avg(revenue) AS revenue, avg(debt_ratio) AS debt_ratio, avg(current_ratio) AS current_ratio, avg(quick_ratio) AS quick_ratio, avg(roa) AS roa, avg(roe) AS roe, avg(operating_margin) AS operating_margin, avg(ebitda_margin) AS ebitda_margin, avg(net_profit_margin) AS net_profit_margin, avg(asset_turnover) AS asset_turnover, avg(debt_to_equity) AS debt_to_equity, avg(interest_coverage) AS interest_coverage FROM ff),
f AS (SELECT ff.company_id, ff.date, coalesce(ff.revenue, m.revenue) AS revenue, coalesce(ff.debt_ratio, m.debt_ratio) AS debt_ratio, coalesce(ff.current_ratio, m.current_ratio) AS current_ratio, coalesce(ff.quick_ratio, m.quick_ratio) AS quick_ratio, coalesce(ff.roa, m.roa) AS roa, coalesce(ff.roe, m.roe) AS roe, coalesce(ff.operating_margin, m.operating_margin) AS operating_margin, coalesce(ff.ebitda_margin, m.ebitda_margin) AS ebitda_margin, coalesce(ff.net_profit_margin, m.net_profit_margin) AS net_profit_margin, coalesce(ff.asset_turnover, m.asset_turnover) AS asset_turnover, coalesce(ff.debt_to_equity, m.debt_to_equity) AS debt_to_equity, coalesce(ff.interest_coverage, m.interest_coverage) AS interest_coverage FROM ff CROSS JOIN m),
s AS (SELECT avg(revenue) AS m_revenue, stddev_pop(revenue) AS s_revenue, avg(debt_ratio) AS m_debt_ratio, stddev_pop(debt_ratio) AS s_debt_ratio, avg(current_ratio) AS m_current_ratio, stddev_pop(current_ratio) AS s_current_ratio, avg(quick_ratio) AS m_quick_ratio, stddev_pop(quick_ratio) AS s_quick_ratio, avg(roa) AS m_roa, stddev_pop(roa) AS s_roa, avg(roe) AS m_roe, stddev_pop(roe) AS s_roe, avg(operating_margin) AS m_operating_margin, stddev_pop(operating_margin) AS s_operating_margin, avg(ebitda_margin) AS m_ebitda_margin, stddev_pop(ebitda_margin) AS s_ebitda_margin, avg(net_profit_margin) AS m_net_profit_margin, stddev_pop(net_profit_margin) AS s_net_profit_margin, avg(asset_turnover) AS m_asset_turnover, stddev_pop(asset_turnover) AS s_asset_turnover, avg(debt_to_equity) AS m_debt_to_equity, stddev_pop(debt_to_equity) AS s_debt_to_equity, avg(interest_coverage) AS m_interest_coverage, stddev_pop(interest_coverage) AS s_interest_coverage FROM f),
prepared AS (SELECT f.company_id, f.date, CASE WHEN s_revenue IS NULL THEN NULL WHEN s_revenue = 0 THEN 0.0 ELSE (f.revenue - m_revenue) / s_revenue END AS revenue, CASE WHEN s_debt_ratio IS NULL THEN NULL WHEN s_debt_ratio = 0 THEN 0.0 ELSE (f.debt_ratio - m_debt_ratio) / s_debt_ratio END AS debt_ratio, CASE WHEN s_current_ratio IS NULL THEN NULL WHEN s_current_ratio = 0 THEN 0.0 ELSE (f.current_ratio - m_current_ratio) / s_current_ratio END AS current_ratio, CASE WHEN s_quick_ratio IS NULL THEN NULL WHEN s_quick_ratio = 0 THEN 0.0 ELSE (f.quick_ratio - m_quick_ratio) / s_quick_ratio END AS quick_ratio, CASE WHEN s_roa IS NULL THEN NULL WHEN s_roa = 0 THEN 0.0 ELSE (f.roa - m_roa) / s_roa END AS roa, CASE WHEN s_roe IS NULL THEN NULL WHEN s_roe = 0 THEN 0.0 ELSE (f.roe - m_roe) / s_roe END AS roe, CASE WHEN s_operating_margin IS NULL THEN NULL WHEN s_operating_margin = 0 THEN 0.0 ELSE (f.operating_margin - m_operating_margin) / s_operating_margin END AS operating_margin, CASE WHEN s_ebitda_margin IS NULL THEN NULL WHEN s_ebitda_margin = 0 THEN 0.0 ELSE (f.ebitda_margin - m_ebitda_margin) / s_ebitda_margin END AS ebitda_margin, CASE WHEN s_net_profit_margin IS NULL THEN NULL WHEN s_net_profit_margin = 0 THEN 0.0 ELSE (f.net_profit_margin - m_net_profit_margin) / s_net_profit_margin END AS net_profit_margin, CASE WHEN s_asset_turnover IS NULL THEN NULL WHEN s_asset_turnover = 0 THEN 0.0 ELSE (f.asset_turnover - m_asset_turnover) / s_asset_turnover END AS asset_turnover, CASE WHEN s_debt_to_equity IS NULL THEN NULL WHEN s_debt_to_equity = 0 THEN 0.0 ELSE (f.debt_to_equity - m_debt_to_equity) / s_debt_to_equity END AS debt_to_equity, CASE WHEN s_interest_coverage IS NULL THEN NULL WHEN s_interest_coverage = 0 THEN 0.0 ELSE (f.interest_coverage - m_interest_coverage) / s_interest_coverage END AS interest_coverage
FROM f CROSS JOIN s),
cat_src AS (
  SELECT DISTINCT company_id, coalesce(industry, 'UNKNOWN') AS industry,
         coalesce(size, 'UNKNOWN') AS size, coalesce(country, 'UNKNOWN') AS country,
         coalesce(region, 'UNKNOWN') AS region
  FROM companies),
codes AS (SELECT company_id,
       CAST(dense_rank() OVER (ORDER BY industry COLLATE "binary") - 1 AS INTEGER) AS industry_code,
       CAST(dense_rank() OVER (ORDER BY size COLLATE "binary") - 1 AS INTEGER) AS size_code,
       CAST(dense_rank() OVER (ORDER BY country COLLATE "binary") - 1 AS INTEGER) AS country_code,
       CAST(dense_rank() OVER (ORDER BY region COLLATE "binary") - 1 AS INTEGER) AS region_code
FROM cat_src),
lab AS (
  SELECT company_id, rating AS label, date AS label_date
  FROM (SELECT r.*, row_number() OVER (PARTITION BY company_id ORDER BY date DESC, action_id DESC) AS rn
        FROM credit_ratings AS r
        WHERE coalesce(list_position(['AAA','AA+','AA','AA-','A+','A','A-','BBB+','BBB','BBB-','BB+','BB','BB-',
              'B+','B','B-','CCC+','CCC','CCC-','CC','C','D'], rating), 0) > 0)
  WHERE rn = 1 AND company_id IN (SELECT company_id FROM companies)),
newest AS (SELECT company_id, max(date) AS date FROM financial_metrics GROUP BY company_id),
tf AS (
  SELECT company_id, date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
         CAST(quarter(date) AS INTEGER) AS quarter, CAST(isodow(date) - 1 AS INTEGER) AS dayofweek,
         CAST(date - lag(date) OVER (PARTITION BY company_id ORDER BY date) AS INTEGER) AS days_since_update
  FROM (SELECT DISTINCT company_id, date FROM financial_metrics)),
hist AS (
  SELECT l.company_id, count(r.rating) AS rating_updates, count(DISTINCT r.rating) AS unique_ratings,
         CAST(max(r.date) - min(r.date) AS INTEGER) AS rating_history_days,
         count(r.rating) / NULLIF(CAST(max(r.date) - min(r.date) AS DOUBLE), 0) AS rating_change_frequency
  FROM lab AS l JOIN credit_ratings AS r ON r.company_id = l.company_id AND r.date < l.label_date
  GROUP BY l.company_id)
SELECT l.company_id, l.label, n.date, p.revenue, p.debt_ratio, p.current_ratio, p.quick_ratio, p.roa, p.roe,
       p.operating_margin, p.ebitda_margin, p.net_profit_margin, p.asset_turnover, p.debt_to_equity,
       p.interest_coverage, c.industry_code, c.size_code, c.country_code, c.region_code,
       t.year, t.month, t.quarter, t.dayofweek, t.days_since_update,
       coalesce(h.rating_updates, 0) AS rating_updates, coalesce(h.unique_ratings, 0) AS unique_ratings,
       h.rating_history_days, h.rating_change_frequency
FROM lab AS l
LEFT JOIN newest AS n USING (company_id)
LEFT JOIN prepared AS p ON p.company_id = l.company_id AND p.date = n.date
LEFT JOIN tf AS t ON t.company_id = l.company_id AND t.date = n.date
LEFT JOIN codes AS c ON c.company_id = l.company_id
LEFT JOIN hist AS h ON h.company_id = l.company_id
