-- Each rating action labelled against the company's previous action (date, then action_id).
WITH s AS (SELECT ['AAA','AA+','AA','AA-','A+','A','A-','BBB+','BBB','BBB-','BB+','BB','BB-','B+','B','B-',
                   'CCC+','CCC','CCC-','CC','C','D'] AS scale),
o AS (
  SELECT * EXCLUDE (previous_rating, review_type), lag(rating) OVER w AS previous_rating,
         row_number() OVER w AS rn
  FROM credit_ratings WINDOW w AS (PARTITION BY company_id ORDER BY date, action_id)),
c AS (
  SELECT o.*, CASE
      WHEN rn = 1 THEN 'no change'
      WHEN coalesce(list_position(scale, rating), 0) = 0 OR coalesce(list_position(scale, previous_rating), 0) = 0 THEN NULL
      WHEN list_position(scale, rating) < list_position(scale, previous_rating) THEN 'upgrade'
      WHEN list_position(scale, rating) > list_position(scale, previous_rating) THEN 'downgrade'
      ELSE 'no change' END AS rating_change
  FROM o, s)
SELECT action_id, company_id, date, rating, previous_rating, rating_change,
       CASE WHEN rating_change = 'upgrade' THEN 'Rating upgrade reflects changes in financial metrics and market conditions'
            WHEN rating_change = 'downgrade' THEN 'Rating downgrade reflects changes in financial metrics and market conditions'
            ELSE rationale END AS rationale,
       CASE WHEN rn = 1 THEN 'Regular Review' ELSE 'Rating Action' END AS review_type
FROM c
