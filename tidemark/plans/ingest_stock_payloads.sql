-- Rows of each symbol's latest stock payload when it is good, in date order.
WITH p AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS jb FROM stock_payloads),
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY requested_at DESC, fetch_id DESC) AS rn FROM p)
    WHERE rn = 1
), o AS (SELECT * FROM latest WHERE http_status = 200 AND json_type(jb) = 'OBJECT' AND COALESCE(json_type(jb, '$.historical') = 'ARRAY', false)), hist AS (
    SELECT fetch_id, symbol, requested_at, CAST(json_extract(jb, '$.historical') AS JSON[]) AS items FROM o
), elements AS (
    SELECT fetch_id, symbol, requested_at, seq, items[seq + 1] AS rec
    FROM (SELECT *, unnest(range(len(items))) AS seq FROM hist)
), records AS (
    SELECT fetch_id, symbol, requested_at, CAST(seq AS INTEGER) AS seq,
           json_extract_string(rec, '$.date') AS date,
           TRY_CAST(json_extract_string(rec, '$.open') AS DOUBLE) AS open,
           TRY_CAST(json_extract_string(rec, '$.high') AS DOUBLE) AS high,
           TRY_CAST(json_extract_string(rec, '$.low') AS DOUBLE) AS low,
           TRY_CAST(json_extract_string(rec, '$.close') AS DOUBLE) AS close,
           TRY_CAST(json_extract_string(rec, '$.adjClose') AS DOUBLE) AS adj_close,
           CAST(TRY_CAST(json_extract_string(rec, '$.volume') AS DOUBLE) AS BIGINT) AS volume,
           TRY_CAST(json_extract_string(rec, '$.changePercent') AS DOUBLE) AS change_percent,
           json_extract_string(rec, '$.label') AS label
    FROM elements
),
dated AS (
    SELECT symbol, seq, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                             THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS date, close
    FROM records
)
SELECT symbol, seq, date, close,
       CAST(row_number() OVER (PARTITION BY symbol ORDER BY date NULLS LAST, seq) - 1 AS INTEGER) AS row_index
FROM dated
