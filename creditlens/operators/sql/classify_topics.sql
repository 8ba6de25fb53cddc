-- One classification per article: its non-NULL reply with the greatest request_id,
-- parsed like parse_topic_replies; an article with only failed replies is
-- others/0.0/NULL/NULL under its greatest request_id.
WITH t AS (
  SELECT ['earnings','market_performance','merger_acquisition','regulatory','product_launch',
          'leadership_change','industry_trends','financial_results','strategic_initiative',
          'market_expansion','partnership','investment','restructuring','others'] AS topics),
l AS (
  SELECT request_id, article_id, reply,
         list_transform(string_split(reply, chr(10)),
           lambda x: regexp_replace(x, '^[\t\n\x0b\f\r \x1c-\x1f\x85\pZ]+|[\t\n\x0b\f\r \x1c-\x1f\x85\pZ]+$', '', 'g')) AS lines
  FROM (SELECT article_id, coalesce(max(request_id) FILTER (WHERE reply IS NOT NULL), max(request_id)) AS request_id,
          arg_max(reply, request_id) FILTER (WHERE reply IS NOT NULL) AS reply
   FROM topic_replies GROUP BY article_id)),
v AS (
  SELECT request_id, article_id, reply, lines,
    list_transform(list_filter(lines, lambda x: starts_with(x, 'PRIMARY:')),
      lambda x: regexp_replace(x[9:], '^[\t\n\x0b\f\r \x1c-\x1f\x85\pZ]+|[\t\n\x0b\f\r \x1c-\x1f\x85\pZ]+$', '', 'g')) AS prim,
    list_transform(list_filter(lines, lambda x: starts_with(x, 'CONFIDENCE:')),
      lambda x: regexp_replace(x[12:], '^[\t\n\x0b\f\r \x1c-\x1f\x85\pZ]+|[\t\n\x0b\f\r \x1c-\x1f\x85\pZ]+$', '', 'g')) AS conf,
    list_filter(list_transform(list_filter(lines, lambda x: starts_with(x, 'SECONDARY:')),
      lambda x: regexp_replace(x[11:], '^[\t\n\x0b\f\r \x1c-\x1f\x85\pZ]+|[\t\n\x0b\f\r \x1c-\x1f\x85\pZ]+$', '', 'g')),
      lambda y: lower(y) <> 'none') AS sec,
    list_transform(list_filter(lines, lambda x: starts_with(x, 'KEYWORDS:')),
      lambda x: regexp_replace(x[10:], '^[\t\n\x0b\f\r \x1c-\x1f\x85\pZ]+|[\t\n\x0b\f\r \x1c-\x1f\x85\pZ]+$', '', 'g')) AS kw
  FROM l),
c AS (
  SELECT *,
    coalesce(len(list_filter(prim, lambda x: NOT regexp_full_match(x, '[+-]?[0-9]+')
                                 OR coalesce(TRY_CAST(x AS HUGEINT) NOT BETWEEN 1 AND 14, true))), 0)
    + coalesce(len(list_filter(sec, lambda x: NOT regexp_full_match(x, '[+-]?[0-9]+')
                                 OR coalesce(TRY_CAST(x AS HUGEINT) NOT BETWEEN 1 AND 14, true))), 0)
    + coalesce(len(list_filter(conf, lambda x: NOT regexp_full_match(x, '[+-]?[0-9]+(\.[0-9]+)?'))), 0) AS bad
  FROM v)
SELECT article_id, request_id,
  CASE WHEN bad > 0 OR reply IS NULL OR len(prim) = 0 THEN 'others'
       ELSE topics[CAST(prim[-1] AS INTEGER)] END AS primary_topic,
  CASE WHEN bad > 0 THEN 0.5 WHEN reply IS NULL OR len(prim) = 0 THEN 0.0
       WHEN len(conf) = 0 THEN 0.0 ELSE CAST(conf[-1] AS DOUBLE) END AS confidence,
  CASE WHEN bad > 0 OR reply IS NULL OR len(prim) = 0 OR len(sec) = 0 THEN NULL
       ELSE [topics[CAST(sec[-1] AS INTEGER)]] END AS secondary_topics,
  CASE WHEN bad > 0 THEN []::VARCHAR[] WHEN reply IS NULL OR len(prim) = 0 THEN NULL
       WHEN len(kw) = 0 THEN []::VARCHAR[]
       ELSE list_transform(string_split(kw[-1], ','),
         lambda x: regexp_replace(x, '^[\t\n\x0b\f\r \x1c-\x1f\x85\pZ]+|[\t\n\x0b\f\r \x1c-\x1f\x85\pZ]+$', '', 'g')) END AS keywords
FROM c, t
