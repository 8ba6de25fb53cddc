-- Profiled companies with an on-scale rating: latest such rating and a seeded exact-size split.
WITH s AS (SELECT ['AAA','AA+','AA','AA-','A+','A','A-','BBB+','BBB','BBB-','BB+','BB','BB-','B+','B','B-',
                   'CCC+','CCC','CCC-','CC','C','D'] AS scale),
lab AS (
  SELECT company_id, rating AS label
  FROM (SELECT r.*, row_number() OVER (PARTITION BY company_id ORDER BY date DESC, action_id DESC) AS rn
        FROM credit_ratings AS r, s WHERE coalesce(list_position(scale, rating), 0) > 0)
  WHERE rn = 1 AND company_id IN (SELECT company_id FROM companies)),
r AS (SELECT company_id, label,
             row_number() OVER (ORDER BY md5('42|' || company_id), company_id) - 1 AS rk,
             count(*) OVER () AS n FROM lab)
SELECT company_id, label,
       CASE WHEN rk < CAST(floor(n * 0.8::DOUBLE) AS BIGINT) THEN 'train'
            WHEN rk < CAST(floor(n * (0.8::DOUBLE + 0.1::DOUBLE)) AS BIGINT) THEN 'validation'
            ELSE 'test' END AS split
FROM r
