-- Generation replies per kind and parse status, with each status's share of its kind.
WITH art AS (
WITH l AS (
  SELECT request_id, company_id, reply, string_split(reply, chr(10)) AS lines
  FROM generation_replies WHERE kind = 'article'),
v AS (
  SELECT *,
    CASE WHEN list_max(list_transform(lines, lambda x, i: CASE WHEN starts_with(x, 'HEADLINE:') THEN i END)) IS NOT NULL THEN regexp_replace(substr(lines[list_max(list_transform(lines, lambda x, i: CASE WHEN starts_with(x, 'HEADLINE:') THEN i END))], 10), '^[\t\n\x0b\f\r \x1c-\x1f\x85\pZ]+|[\t\n\x0b\f\r \x1c-\x1f\x85\pZ]+$', '', 'g') END AS headline,
    CASE WHEN list_max(list_transform(lines, lambda x, i: CASE WHEN starts_with(x, 'SOURCE:') THEN i END)) IS NOT NULL THEN regexp_replace(substr(lines[list_max(list_transform(lines, lambda x, i: CASE WHEN starts_with(x, 'SOURCE:') THEN i END))], 8), '^[\t\n\x0b\f\r \x1c-\x1f\x85\pZ]+|[\t\n\x0b\f\r \x1c-\x1f\x85\pZ]+$', '', 'g') END AS source,
    CASE WHEN list_max(list_transform(lines, lambda x, i: CASE WHEN starts_with(x, 'AUTHOR:') THEN i END)) IS NOT NULL THEN regexp_replace(substr(lines[list_max(list_transform(lines, lambda x, i: CASE WHEN starts_with(x, 'AUTHOR:') THEN i END))], 8), '^[\t\n\x0b\f\r \x1c-\x1f\x85\pZ]+|[\t\n\x0b\f\r \x1c-\x1f\x85\pZ]+$', '', 'g') END AS author,
    CASE WHEN list_max(list_transform(lines, lambda x, i: CASE WHEN starts_with(x, 'CATEGORY:') THEN i END)) IS NOT NULL THEN regexp_replace(substr(lines[list_max(list_transform(lines, lambda x, i: CASE WHEN starts_with(x, 'CATEGORY:') THEN i END))], 10), '^[\t\n\x0b\f\r \x1c-\x1f\x85\pZ]+|[\t\n\x0b\f\r \x1c-\x1f\x85\pZ]+$', '', 'g') END AS category,
    list_max(list_transform(lines, lambda x, i: CASE WHEN starts_with(x, 'ARTICLE:') THEN i END)) AS a
  FROM l),
b AS (
  SELECT *, coalesce(list_min(list_filter(list_transform(lines, lambda x, i: CASE WHEN (starts_with(x, 'HEADLINE:') OR starts_with(x, 'SOURCE:') OR starts_with(x, 'AUTHOR:') OR starts_with(x, 'CATEGORY:') OR starts_with(x, 'ARTICLE:')) AND i > a THEN i END), lambda y: y IS NOT NULL)), len(lines) + 1) AS e
  FROM v),
t AS (
  SELECT *, CASE WHEN a IS NOT NULL THEN regexp_replace(array_to_string(list_concat([regexp_replace(substr(lines[a], 9), '^[\t\n\x0b\f\r \x1c-\x1f\x85\pZ]+|[\t\n\x0b\f\r \x1c-\x1f\x85\pZ]+$', '', 'g')], lines[a + 1:e - 1]), chr(10)), '^[\t\n\x0b\f\r \x1c-\x1f\x85\pZ]+|[\t\n\x0b\f\r \x1c-\x1f\x85\pZ]+$', '', 'g') END AS body
  FROM b),
o AS (SELECT *, reply IS NOT NULL AND coalesce(headline, '') <> '' AND coalesce(body, '') <> '' AS ok FROM t)
SELECT request_id, company_id,
       CASE WHEN ok THEN headline END AS headline,
       CASE WHEN ok AND source <> '' THEN source END AS source,
       CASE WHEN ok AND author <> '' THEN author END AS author,
       CASE WHEN ok AND category <> '' THEN category END AS category,
       CASE WHEN ok THEN body END AS text,
       CASE WHEN ok THEN 'ok' ELSE 'failed' END AS status
FROM o
),
js AS (
WITH WS AS (SELECT '^[\t\n\x0b\f\r \x1c-\x1f\x85\pZ]+|[\t\n\x0b\f\r \x1c-\x1f\x85\pZ]+$' AS ws),
r AS (
  SELECT g.request_id, g.company_id, g.kind,
         regexp_replace(replace(replace(g.reply, '```json', ''), '```', ''), WS.ws, '', 'g') AS body
  FROM generation_replies AS g, WS
  WHERE g.kind IN ('profile', 'metrics', 'rating')),
j AS (
  SELECT *, CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
                 THEN CAST(body AS JSON) END AS doc
  FROM r),
t AS (
  SELECT *,
    json_type(doc, '$.industry') = 'VARCHAR' AND json_type(doc, '$.size') = 'VARCHAR'
      AND json_type(doc, '$.country') = 'VARCHAR' AS profile_ok,
    list_bool_and(list_transform(['revenue','debt_ratio','current_ratio','quick_ratio','roa','roe',
        'operating_margin','ebitda_margin','net_profit_margin','asset_turnover'],
        lambda k: coalesce(json_type(doc, '$.' || k) IN ('BIGINT', 'UBIGINT', 'DOUBLE'), false))) AS metrics_ok,
    json_type(doc, '$.rating') = 'VARCHAR' AND json_type(doc, '$.outlook') = 'VARCHAR' AS rating_ok
  FROM j),
s AS (
  SELECT *, CASE
      WHEN doc IS NULL THEN 'malformed'
      WHEN kind = 'profile' AND NOT coalesce(profile_ok, false) THEN 'incomplete'
      WHEN kind = 'metrics' AND NOT metrics_ok THEN 'incomplete'
      WHEN kind = 'rating' AND NOT coalesce(rating_ok, false) THEN 'incomplete'
      WHEN kind = 'rating' AND NOT list_contains(['AAA','AA+','AA','AA-','A+','A','A-','BBB+','BBB',
          'BBB-','BB+','BB','BB-','B+','B','B-'], doc ->> '$.rating') THEN 'rejected'
      ELSE 'ok' END AS status
  FROM t)
SELECT request_id, company_id, kind, status,
  CASE WHEN status = 'ok' AND kind = 'profile' THEN doc ->> '$.industry' END AS industry,
  CASE WHEN status = 'ok' AND kind = 'profile' THEN doc ->> '$.size' END AS size,
  CASE WHEN status = 'ok' AND kind = 'profile' THEN doc ->> '$.country' END AS country,
  CASE WHEN status = 'ok' AND kind = 'profile' AND json_type(doc, '$.region') = 'VARCHAR' THEN doc ->> '$.region' END AS region,
  CASE WHEN status = 'ok' AND kind = 'profile' AND json_type(doc, '$.main_product') = 'VARCHAR' THEN doc ->> '$.main_product' END AS main_product,
  CASE WHEN status = 'ok' AND kind = 'profile' AND json_type(doc, '$.year_founded') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(doc ->> '$.year_founded' AS BIGINT)
       WHEN status = 'ok' AND kind = 'profile' AND json_type(doc, '$.year_founded') = 'DOUBLE'
            AND CAST(doc ->> '$.year_founded' AS DOUBLE) = floor(CAST(doc ->> '$.year_founded' AS DOUBLE))
       THEN TRY_CAST(CAST(doc ->> '$.year_founded' AS DOUBLE) AS BIGINT) END AS year_founded,
  CASE WHEN status = 'ok' AND kind = 'profile' AND json_type(doc, '$.sector') = 'VARCHAR' THEN doc ->> '$.sector' END AS sector,
  CASE WHEN status = 'ok' AND kind = 'profile' AND json_type(doc, '$.employee_count') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(doc ->> '$.employee_count' AS BIGINT)
       WHEN status = 'ok' AND kind = 'profile' AND json_type(doc, '$.employee_count') = 'DOUBLE'
            AND CAST(doc ->> '$.employee_count' AS DOUBLE) = floor(CAST(doc ->> '$.employee_count' AS DOUBLE))
       THEN TRY_CAST(CAST(doc ->> '$.employee_count' AS DOUBLE) AS BIGINT) END AS employee_count,
  CASE WHEN status = 'ok' AND kind = 'profile' AND json_type(doc, '$.market_cap_category') = 'VARCHAR' THEN doc ->> '$.market_cap_category' END AS market_cap_category,
  CASE WHEN status = 'ok' AND kind = 'metrics' THEN CAST(doc ->> '$.revenue' AS DOUBLE) END AS revenue,
  CASE WHEN status = 'ok' AND kind = 'metrics' THEN CAST(doc ->> '$.debt_ratio' AS DOUBLE) END AS debt_ratio,
  CASE WHEN status = 'ok' AND kind = 'metrics' THEN CAST(doc ->> '$.current_ratio' AS DOUBLE) END AS current_ratio,
  CASE WHEN status = 'ok' AND kind = 'metrics' THEN CAST(doc ->> '$.quick_ratio' AS DOUBLE) END AS quick_ratio,
  CASE WHEN status = 'ok' AND kind = 'metrics' THEN CAST(doc ->> '$.roa' AS DOUBLE) END AS roa,
  CASE WHEN status = 'ok' AND kind = 'metrics' THEN CAST(doc ->> '$.roe' AS DOUBLE) END AS roe,
  CASE WHEN status = 'ok' AND kind = 'metrics' THEN CAST(doc ->> '$.operating_margin' AS DOUBLE) END AS operating_margin,
  CASE WHEN status = 'ok' AND kind = 'metrics' THEN CAST(doc ->> '$.ebitda_margin' AS DOUBLE) END AS ebitda_margin,
  CASE WHEN status = 'ok' AND kind = 'metrics' THEN CAST(doc ->> '$.net_profit_margin' AS DOUBLE) END AS net_profit_margin,
  CASE WHEN status = 'ok' AND kind = 'metrics' THEN CAST(doc ->> '$.asset_turnover' AS DOUBLE) END AS asset_turnover,
  CASE WHEN status = 'ok' AND kind = 'rating' THEN doc ->> '$.rating' END AS rating,
  CASE WHEN status = 'ok' AND kind = 'rating' THEN doc ->> '$.outlook' END AS outlook,
  CASE WHEN status = 'ok' AND kind = 'rating' AND json_type(doc, '$.rationale') = 'VARCHAR' THEN doc ->> '$.rationale' END AS rationale
FROM s
),
st AS (SELECT 'article' AS kind, status FROM art UNION ALL SELECT kind, status FROM js)
SELECT kind, status, count(*) AS replies,
       count(*) / sum(count(*)) OVER (PARTITION BY kind) AS share
FROM st GROUP BY kind, status
