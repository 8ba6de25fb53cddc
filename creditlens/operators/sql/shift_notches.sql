-- Every rating action moved by each default adjustment; off-scale and NULL ratings pass.
WITH a AS (SELECT unnest([-2.5, -1.0, -0.1, 0.0, 0.8, 1.0, 2.5, 30.0]::DOUBLE[]) AS adjustment),
s AS (SELECT ['AAA','AA+','AA','AA-','A+','A','A-','BBB+','BBB','BBB-','BB+','BB','BB-','B+','B','B-',
              'CCC+','CCC','CCC-','CC','C','D'] AS scale)
SELECT r.action_id, a.adjustment, r.rating,
       CASE WHEN coalesce(list_position(scale, r.rating), 0) = 0 THEN r.rating
            ELSE scale[CAST(least(greatest(trunc(list_position(scale, r.rating) - 1 + a.adjustment), 0), 21) AS INTEGER) + 1]
       END AS shifted_rating
FROM credit_ratings AS r, a, s
