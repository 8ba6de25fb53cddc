-- Rating actions with the mean label of the company's articles dated 1 to 90 days earlier.
WITH s AS (SELECT ['AAA','AA+','AA','AA-','A+','A','A-','BBB+','BBB','BBB-','BB+','BB','BB-','B+','B','B-','CCC+','CCC','CCC-','CC','C','D'] AS scale),
actions AS (
  SELECT action_id, company_id, date, row_number() OVER w AS nr,
         list_position(scale, rating) AS now, list_position(scale, lag(rating) OVER w) AS before
  FROM credit_ratings, s WINDOW w AS (PARTITION BY company_id ORDER BY date, action_id)),
changes AS (
  SELECT action_id, company_id, date,
         CASE WHEN nr = 1 THEN 'no change' WHEN coalesce(now, 0) = 0 OR coalesce(before, 0) = 0 THEN NULL
              WHEN now < before THEN 'upgrade' WHEN now > before THEN 'downgrade' ELSE 'no change' END AS rating_change
  FROM actions),
scored AS (
  SELECT DISTINCT n.article_id, n.company_id, n.date,
         CASE WHEN logit_negative >= greatest(logit_neutral, logit_positive) THEN -1
              WHEN logit_neutral >= logit_positive THEN 0 ELSE 1 END AS label
  FROM news_articles AS n JOIN sentiment_logits AS l USING (article_id)
  WHERE logit_negative IS NOT NULL AND logit_neutral IS NOT NULL AND logit_positive IS NOT NULL),
joined AS (
  SELECT c.action_id, c.company_id, c.date, c.rating_change, count(label) AS n_scored, avg(label) AS avg_sentiment
  FROM changes AS c
  LEFT JOIN scored AS a ON a.company_id = c.company_id AND a.date BETWEEN c.date - 90 AND c.date - 1
  GROUP BY ALL)
SELECT *, CASE WHEN avg_sentiment = 0 OR avg_sentiment IS NULL THEN NULL
               WHEN rating_change = 'upgrade' THEN avg_sentiment > 0
               WHEN rating_change = 'downgrade' THEN avg_sentiment < 0 END AS news_agrees
FROM joined
