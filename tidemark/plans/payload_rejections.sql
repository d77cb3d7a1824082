-- Every payload that cannot be ingested, with its first failing reason.
WITH p AS (
    SELECT 'coin' AS feed, fetch_id, asset, http_status, body FROM coin_payloads
    UNION ALL
    SELECT 'stock', fetch_id, symbol, http_status, body FROM stock_payloads
), j AS (
    SELECT *, CASE WHEN json_valid(body) THEN body END AS jb FROM p
), r AS (
    SELECT feed, fetch_id, asset, http_status,
           CASE WHEN http_status <> 200 THEN 'http_error'
                WHEN jb IS NULL THEN 'unparseable'
                WHEN json_type(jb) = 'OBJECT' AND (list_contains(json_keys(jb), 'error')
                                                   OR list_contains(json_keys(jb), 'Error Message')) THEN 'error_body'
                WHEN feed = 'coin' AND NOT (json_type(jb) = 'OBJECT'
          AND COALESCE(json_type(jb, '$.prices') = 'ARRAY', false)
          AND COALESCE(json_type(jb, '$.market_caps') = 'ARRAY', false)
          AND COALESCE(json_type(jb, '$.total_volumes') = 'ARRAY', false)) THEN 'missing_data'
                WHEN feed = 'stock' AND NOT (json_type(jb) = 'OBJECT' AND COALESCE(json_type(jb, '$.historical') = 'ARRAY', false)) THEN 'missing_data'
           END AS reason
    FROM j
)
SELECT * FROM r WHERE reason IS NOT NULL
