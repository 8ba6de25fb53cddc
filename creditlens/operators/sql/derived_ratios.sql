-- Debt-to-equity and interest coverage from raw values; a zero divisor gives NULL.
SELECT company_id, date, debt_ratio, operating_margin,
       CASE WHEN 1.0 - debt_ratio <> 0 THEN debt_ratio / (1.0 - debt_ratio) END AS debt_to_equity,
       CASE WHEN debt_ratio <> 0 THEN operating_margin / debt_ratio END AS interest_coverage
FROM financial_metrics
