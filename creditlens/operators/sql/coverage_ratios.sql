-- Floored interest coverage m / max(d, 0.01) and debt-to-equity; NULL inputs give NULL.
SELECT company_id, date,
       CASE WHEN debt_ratio IS NULL OR operating_margin IS NULL THEN NULL
            WHEN isnan(debt_ratio) THEN operating_margin / debt_ratio
            ELSE operating_margin / greatest(debt_ratio, 0.01) END AS interest_coverage_ratio,
       CASE WHEN 1.0 - debt_ratio <> 0 THEN debt_ratio / (1.0 - debt_ratio) END AS debt_to_equity
FROM financial_metrics
