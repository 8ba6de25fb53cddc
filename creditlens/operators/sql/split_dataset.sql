-- Seeded exact-size split of the distinct companies, ranked by md5('42|' || company_id).
WITH k AS (SELECT DISTINCT company_id FROM companies),
r AS (SELECT company_id, row_number() OVER (ORDER BY md5('42|' || company_id), company_id) - 1 AS rk,
             count(*) OVER () AS n FROM k)
SELECT company_id,
       CASE WHEN rk < CAST(floor(n * 0.8::DOUBLE) AS BIGINT) THEN 'train'
            WHEN rk < CAST(floor(n * (0.8::DOUBLE + 0.1::DOUBLE)) AS BIGINT) THEN 'validation'
            ELSE 'test' END AS split
FROM r
