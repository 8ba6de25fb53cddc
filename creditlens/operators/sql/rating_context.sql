-- Each profiled company's newest metrics row with industry and size.
WITH newest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY date DESC) AS rn
                 FROM (SELECT DISTINCT * FROM financial_metrics))
  WHERE rn = 1)
SELECT n.company_id, n.date, n.revenue, n.debt_ratio,
       CASE WHEN n.debt_ratio IS NULL OR n.operating_margin IS NULL THEN NULL
            WHEN isnan(n.debt_ratio) THEN n.operating_margin / n.debt_ratio
            ELSE n.operating_margin / greatest(n.debt_ratio, 0.01) END AS interest_coverage,
       n.roe, n.operating_margin, c.industry, c.size
FROM newest AS n JOIN (SELECT DISTINCT company_id, industry, size FROM companies) AS c USING (company_id)
