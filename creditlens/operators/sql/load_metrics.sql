-- Every stored metrics row, typed, repeats kept.
SELECT company_id, date, revenue, debt_ratio, current_ratio, quick_ratio, roa, roe, operating_margin,
       ebitda_margin, net_profit_margin, asset_turnover
FROM financial_metrics
