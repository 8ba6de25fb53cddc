-- Consecutive on-scale rating pairs per company, counted, with shares per from_rating.
WITH s AS (
  SELECT ['AAA','AA+','AA','AA-','A+','A','A-','BBB+','BBB','BBB-','BB+','BB','BB-','B+','B','B-',
          'CCC+','CCC','CCC-','CC','C','D'] AS scale),
pairs AS (
  SELECT lag(rating) OVER (PARTITION BY company_id ORDER BY date, action_id) AS from_rating,
         rating AS to_rating
  FROM credit_ratings),
kept AS (
  SELECT from_rating, to_rating FROM pairs, s
  WHERE coalesce(list_position(scale, from_rating), 0) > 0
    AND coalesce(list_position(scale, to_rating), 0) > 0),
counts AS (SELECT from_rating, to_rating, count(*) AS transitions FROM kept GROUP BY 1, 2)
SELECT from_rating, to_rating, transitions,
       transitions / sum(transitions) OVER (PARTITION BY from_rating) AS share
FROM counts
