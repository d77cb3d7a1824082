-- Every element of every parseable coin payload array.
WITH p AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS jb FROM coin_payloads),
o AS (SELECT * FROM p WHERE http_status = 200 AND json_type(jb) = 'OBJECT'), fields AS (
    SELECT o.fetch_id, o.asset, o.requested_at, x.field, CAST(json_extract(o.jb, '$.' || x.field) AS JSON[]) AS items
    FROM o o, (SELECT unnest(['prices', 'market_caps', 'total_volumes']) AS field) x
    WHERE json_type(o.jb, '$.' || x.field) = 'ARRAY'
), elements AS (
    SELECT fetch_id, asset, requested_at, field, ordinal, items[ordinal + 1] AS el
    FROM (SELECT *, unnest(range(len(items))) AS ordinal FROM fields)
), points AS (
    SELECT fetch_id, asset, requested_at, field, CAST(ordinal AS INTEGER) AS ordinal,
           CASE WHEN json_type(el) = 'ARRAY' AND json_array_length(el) = 2
                THEN CAST(trunc(CAST(json_extract(el, '$[0]') AS DOUBLE)) AS BIGINT) END AS unix_ms,
           CASE WHEN json_type(el) = 'ARRAY' AND json_array_length(el) = 2
                THEN TRY_CAST(json_extract_string(el, '$[1]') AS DOUBLE) END AS value
    FROM elements
)
SELECT fetch_id, asset, field, ordinal, unix_ms, value FROM points
