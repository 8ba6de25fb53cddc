-- Row count, column count and column names (stored order) of the four source tables.
WITH cols AS (
  SELECT table_name, count(*) AS column_count, list(column_name ORDER BY column_index) AS column_names
  FROM duckdb_columns()
  WHERE table_name IN ('companies', 'news_articles', 'financial_metrics', 'credit_ratings')
  GROUP BY table_name),
rows AS (
  SELECT 'companies' AS table_name, count(*) AS row_count FROM companies
  UNION ALL SELECT 'news_articles', count(*) FROM news_articles
  UNION ALL SELECT 'financial_metrics', count(*) FROM financial_metrics
  UNION ALL SELECT 'credit_ratings', count(*) FROM credit_ratings)
SELECT table_name, row_count, CAST(column_count AS INTEGER) AS column_count, column_names
FROM rows JOIN cols USING (table_name)
