-- Metric values with non-finite values cleared and NULLs filled by the whole-table mean.
WITH c AS (SELECT company_id, date, CASE WHEN isnan(revenue) OR isinf(revenue) THEN NULL ELSE revenue END AS revenue, CASE WHEN isnan(debt_ratio) OR isinf(debt_ratio) THEN NULL ELSE debt_ratio END AS debt_ratio, CASE WHEN isnan(current_ratio) OR isinf(current_ratio) THEN NULL ELSE current_ratio END AS current_ratio, CASE WHEN isnan(quick_ratio) OR isinf(quick_ratio) THEN NULL ELSE quick_ratio END AS quick_ratio, CASE WHEN isnan(roa) OR isinf(roa) THEN NULL ELSE roa END AS roa, CASE WHEN isnan(roe) OR isinf(roe) THEN NULL ELSE roe END AS roe, CASE WHEN isnan(operating_margin) OR isinf(operating_margin) THEN NULL ELSE operating_margin END AS operating_margin, CASE WHEN isnan(ebitda_margin) OR isinf(ebitda_margin) THEN NULL ELSE ebitda_margin END AS ebitda_margin, CASE WHEN isnan(net_profit_margin) OR isinf(net_profit_margin) THEN NULL ELSE net_profit_margin END AS net_profit_margin, CASE WHEN isnan(asset_turnover) OR isinf(asset_turnover) THEN NULL ELSE asset_turnover END AS asset_turnover FROM financial_metrics),
m AS (SELECT avg(revenue) AS revenue, avg(debt_ratio) AS debt_ratio, avg(current_ratio) AS current_ratio, avg(quick_ratio) AS quick_ratio, avg(roa) AS roa, avg(roe) AS roe, avg(operating_margin) AS operating_margin, avg(ebitda_margin) AS ebitda_margin, avg(net_profit_margin) AS net_profit_margin, avg(asset_turnover) AS asset_turnover FROM c)
SELECT c.company_id, c.date, coalesce(c.revenue, m.revenue) AS revenue, coalesce(c.debt_ratio, m.debt_ratio) AS debt_ratio, coalesce(c.current_ratio, m.current_ratio) AS current_ratio, coalesce(c.quick_ratio, m.quick_ratio) AS quick_ratio, coalesce(c.roa, m.roa) AS roa, coalesce(c.roe, m.roe) AS roe, coalesce(c.operating_margin, m.operating_margin) AS operating_margin, coalesce(c.ebitda_margin, m.ebitda_margin) AS ebitda_margin, coalesce(c.net_profit_margin, m.net_profit_margin) AS net_profit_margin, coalesce(c.asset_turnover, m.asset_turnover) AS asset_turnover
FROM c CROSS JOIN m
