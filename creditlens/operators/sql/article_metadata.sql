-- Successfully parsed generated articles with defaults (source, author, category) applied
-- before the URL is built, an id from the request, the run date and a word count.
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
d AS (SELECT request_id, company_id, headline, text,
             coalesce(source, 'Newswire') AS source, coalesce(author, 'Financial Reporter') AS author,
             coalesce(category, 'Corporate News') AS category, DATE '2026-09-30' AS date
      FROM art WHERE status = 'ok')
SELECT request_id, 'ART' || lpad(CAST(request_id AS VARCHAR), 12, '0') AS article_id, company_id, date,
       headline, text, source, author, category,
       'https://www.' || replace(lower(source), ' ', '') || '.com/news/' || strftime(date, '%Y/%m/%d')
         || '/' || replace(lower(headline), ' ', '-') AS url,
       CAST(len(regexp_extract_all(text, '[^\t\n\x0b\f\r \x1c-\x1f\x85\pZ]+')) AS BIGINT) AS word_count
FROM d
