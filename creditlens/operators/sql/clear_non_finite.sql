-- Metric value columns with NaN and infinities turned into NULL; every row kept.
SELECT company_id, date,
  CASE WHEN isnan(revenue) OR isinf(revenue) THEN NULL ELSE revenue END AS revenue,
  CASE WHEN isnan(debt_ratio) OR isinf(debt_ratio) THEN NULL ELSE debt_ratio END AS debt_ratio,
  CASE WHEN isnan(current_ratio) OR isinf(current_ratio) THEN NULL ELSE current_ratio END AS current_ratio,
  CASE WHEN isnan(quick_ratio) OR isinf(quick_ratio) THEN NULL ELSE quick_ratio END AS quick_ratio,
  CASE WHEN isnan(roa) OR isinf(roa) THEN NULL ELSE roa END AS roa,
  CASE WHEN isnan(roe) OR isinf(roe) THEN NULL ELSE roe END AS roe,
  CASE WHEN isnan(operating_margin) OR isinf(operating_margin) THEN NULL ELSE operating_margin END AS operating_margin,
  CASE WHEN isnan(ebitda_margin) OR isinf(ebitda_margin) THEN NULL ELSE ebitda_margin END AS ebitda_margin,
  CASE WHEN isnan(net_profit_margin) OR isinf(net_profit_margin) THEN NULL ELSE net_profit_margin END AS net_profit_margin,
  CASE WHEN isnan(asset_turnover) OR isinf(asset_turnover) THEN NULL ELSE asset_turnover END AS asset_turnover
FROM financial_metrics
