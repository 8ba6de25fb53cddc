-- Z-scores of the mean-filled metric values over all rows; 0 for a constant column.
WITH c AS (SELECT company_id, date, CASE WHEN isnan(revenue) OR isinf(revenue) THEN NULL ELSE revenue END AS revenue, CASE WHEN isnan(debt_ratio) OR isinf(debt_ratio) THEN NULL ELSE debt_ratio END AS debt_ratio, CASE WHEN isnan(current_ratio) OR isinf(current_ratio) THEN NULL ELSE current_ratio END AS current_ratio, CASE WHEN isnan(quick_ratio) OR isinf(quick_ratio) THEN NULL ELSE quick_ratio END AS quick_ratio, CASE WHEN isnan(roa) OR isinf(roa) THEN NULL ELSE roa END AS roa, CASE WHEN isnan(roe) OR isinf(roe) THEN NULL ELSE roe END AS roe, CASE WHEN isnan(operating_margin) OR isinf(operating_margin) THEN NULL ELSE operating_margin END AS operating_margin, CASE WHEN isnan(ebitda_margin) OR isinf(ebitda_margin) THEN NULL ELSE ebitda_margin END AS ebitda_margin, CASE WHEN isnan(net_profit_margin) OR isinf(net_profit_margin) THEN NULL ELSE net_profit_margin END AS net_profit_margin, CASE WHEN isnan(asset_turnover) OR isinf(asset_turnover) THEN NULL ELSE asset_turnover END AS asset_turnover FROM financial_metrics),
m AS (SELECT avg(revenue) AS revenue, avg(debt_ratio) AS debt_ratio, avg(current_ratio) AS current_ratio, avg(quick_ratio) AS quick_ratio, avg(roa) AS roa, avg(roe) AS roe, avg(operating_margin) AS operating_margin, avg(ebitda_margin) AS ebitda_margin, avg(net_profit_margin) AS net_profit_margin, avg(asset_turnover) AS asset_turnover FROM c),
f AS (SELECT c.company_id, c.date, coalesce(c.revenue, m.revenue) AS revenue, coalesce(c.debt_ratio, m.debt_ratio) AS debt_ratio, coalesce(c.current_ratio, m.current_ratio) AS current_ratio, coalesce(c.quick_ratio, m.quick_ratio) AS quick_ratio, coalesce(c.roa, m.roa) AS roa, coalesce(c.roe, m.roe) AS roe, coalesce(c.operating_margin, m.operating_margin) AS operating_margin, coalesce(c.ebitda_margin, m.ebitda_margin) AS ebitda_margin, coalesce(c.net_profit_margin, m.net_profit_margin) AS net_profit_margin, coalesce(c.asset_turnover, m.asset_turnover) AS asset_turnover FROM c CROSS JOIN m),
s AS (SELECT avg(revenue) AS m_revenue, stddev_pop(revenue) AS s_revenue, avg(debt_ratio) AS m_debt_ratio, stddev_pop(debt_ratio) AS s_debt_ratio, avg(current_ratio) AS m_current_ratio, stddev_pop(current_ratio) AS s_current_ratio, avg(quick_ratio) AS m_quick_ratio, stddev_pop(quick_ratio) AS s_quick_ratio, avg(roa) AS m_roa, stddev_pop(roa) AS s_roa, avg(roe) AS m_roe, stddev_pop(roe) AS s_roe, avg(operating_margin) AS m_operating_margin, stddev_pop(operating_margin) AS s_operating_margin, avg(ebitda_margin) AS m_ebitda_margin, stddev_pop(ebitda_margin) AS s_ebitda_margin, avg(net_profit_margin) AS m_net_profit_margin, stddev_pop(net_profit_margin) AS s_net_profit_margin, avg(asset_turnover) AS m_asset_turnover, stddev_pop(asset_turnover) AS s_asset_turnover FROM f)
SELECT f.company_id, f.date, CASE WHEN s_revenue IS NULL THEN NULL WHEN s_revenue = 0 THEN 0.0 ELSE (f.revenue - m_revenue) / s_revenue END AS revenue, CASE WHEN s_debt_ratio IS NULL THEN NULL WHEN s_debt_ratio = 0 THEN 0.0 ELSE (f.debt_ratio - m_debt_ratio) / s_debt_ratio END AS debt_ratio, CASE WHEN s_current_ratio IS NULL THEN NULL WHEN s_current_ratio = 0 THEN 0.0 ELSE (f.current_ratio - m_current_ratio) / s_current_ratio END AS current_ratio, CASE WHEN s_quick_ratio IS NULL THEN NULL WHEN s_quick_ratio = 0 THEN 0.0 ELSE (f.quick_ratio - m_quick_ratio) / s_quick_ratio END AS quick_ratio, CASE WHEN s_roa IS NULL THEN NULL WHEN s_roa = 0 THEN 0.0 ELSE (f.roa - m_roa) / s_roa END AS roa, CASE WHEN s_roe IS NULL THEN NULL WHEN s_roe = 0 THEN 0.0 ELSE (f.roe - m_roe) / s_roe END AS roe, CASE WHEN s_operating_margin IS NULL THEN NULL WHEN s_operating_margin = 0 THEN 0.0 ELSE (f.operating_margin - m_operating_margin) / s_operating_margin END AS operating_margin, CASE WHEN s_ebitda_margin IS NULL THEN NULL WHEN s_ebitda_margin = 0 THEN 0.0 ELSE (f.ebitda_margin - m_ebitda_margin) / s_ebitda_margin END AS ebitda_margin, CASE WHEN s_net_profit_margin IS NULL THEN NULL WHEN s_net_profit_margin = 0 THEN 0.0 ELSE (f.net_profit_margin - m_net_profit_margin) / s_net_profit_margin END AS net_profit_margin, CASE WHEN s_asset_turnover IS NULL THEN NULL WHEN s_asset_turnover = 0 THEN 0.0 ELSE (f.asset_turnover - m_asset_turnover) / s_asset_turnover END AS asset_turnover
FROM f CROSS JOIN s
