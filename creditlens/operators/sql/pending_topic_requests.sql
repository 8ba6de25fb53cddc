-- Articles without any non-NULL topic reply, with how often they were asked.
SELECT a.article_id, a.company_id, coalesce(r.n, 0) AS previous_requests
FROM (SELECT DISTINCT article_id, company_id FROM news_articles) AS a
LEFT JOIN (SELECT article_id, count(*) AS n, count(reply) AS ok FROM topic_replies GROUP BY 1) AS r
  USING (article_id)
WHERE coalesce(r.ok, 0) = 0
