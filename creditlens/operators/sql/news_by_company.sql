-- Each company's distinct articles as aligned lists ordered by article_id.
WITH a AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY article_id) AS k FROM news_articles) WHERE k = 1)
SELECT company_id, count(*) AS n_articles,
       list(article_id ORDER BY article_id) AS article_ids,
       list(date ORDER BY article_id) AS dates,
       list(text ORDER BY article_id) AS texts
FROM a GROUP BY company_id
