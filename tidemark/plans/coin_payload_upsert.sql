-- All good coin payloads merged; each tick from the latest request carrying it.
WITH p AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS jb FROM coin_payloads),
o AS (SELECT * FROM p WHERE http_status = 200 AND json_type(jb) = 'OBJECT'
          AND COALESCE(json_type(jb, '$.prices') = 'ARRAY', false)
          AND COALESCE(json_type(jb, '$.market_caps') = 'ARRAY', false)
          AND COALESCE(json_type(jb, '$.total_volumes') = 'ARRAY', false)), fields AS (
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
), firsts AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY fetch_id, field, unix_ms ORDER BY ordinal) AS rk
        FROM points WHERE unix_ms IS NOT NULL) WHERE rk = 1
), coin_rows AS (
    SELECT p.fetch_id, p.asset, p.requested_at, p.unix_ms, p.value AS price, m.value AS market_cap, v.value AS volume
    FROM firsts p
    JOIN firsts m ON m.fetch_id = p.fetch_id AND m.unix_ms = p.unix_ms AND m.field = 'market_caps'
    JOIN firsts v ON v.fetch_id = p.fetch_id AND v.unix_ms = p.unix_ms AND v.field = 'total_volumes'
    WHERE p.field = 'prices'
)
SELECT asset, unix_ms, price, market_cap, volume, fetch_id FROM (
    SELECT *, row_number() OVER (PARTITION BY asset, unix_ms ORDER BY requested_at DESC, fetch_id DESC) AS w FROM coin_rows)
WHERE w = 1
