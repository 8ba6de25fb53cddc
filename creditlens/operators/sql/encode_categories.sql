-- Codes of industry, size, country and region: position among the column's distinct values
-- (NULL as UNKNOWN) in code-point order.
WITH c AS (
  SELECT DISTINCT company_id, coalesce(industry, 'UNKNOWN') AS industry,
         coalesce(size, 'UNKNOWN') AS size, coalesce(country, 'UNKNOWN') AS country,
         coalesce(region, 'UNKNOWN') AS region
  FROM companies)
SELECT company_id,
       CAST(dense_rank() OVER (ORDER BY industry COLLATE "binary") - 1 AS INTEGER) AS industry_code,
       CAST(dense_rank() OVER (ORDER BY size COLLATE "binary") - 1 AS INTEGER) AS size_code,
       CAST(dense_rank() OVER (ORDER BY country COLLATE "binary") - 1 AS INTEGER) AS country_code,
       CAST(dense_rank() OVER (ORDER BY region COLLATE "binary") - 1 AS INTEGER) AS region_code
FROM c
