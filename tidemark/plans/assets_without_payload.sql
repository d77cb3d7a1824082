-- Active assets without any good payload in their feed.
WITH p AS (
    SELECT 'coin_api' AS feed, asset, fetch_id, requested_at, http_status,
           http_status = 200 AND COALESCE(json_valid(body), false)
           AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT'
           AND COALESCE(json_type(CASE WHEN json_valid(body) THEN body END, '$.prices') = 'ARRAY', false)
           AND COALESCE(json_type(CASE WHEN json_valid(body) THEN body END, '$.market_caps') = 'ARRAY', false)
           AND COALESCE(json_type(CASE WHEN json_valid(body) THEN body END, '$.total_volumes') = 'ARRAY', false) AS good
    FROM coin_payloads
    UNION ALL
    SELECT 'stock_api', symbol, fetch_id, requested_at, http_status,
           http_status = 200 AND COALESCE(json_valid(body), false)
           AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT'
           AND COALESCE(json_type(CASE WHEN json_valid(body) THEN body END, '$.historical') = 'ARRAY', false)
    FROM stock_payloads
), per AS (
    SELECT feed, asset, count(*) AS requests, arg_max(http_status, (requested_at, fetch_id)) AS last_status,
           bool_or(COALESCE(good, false)) AS any_good
    FROM p GROUP BY 1, 2
)
SELECT a.asset, a.feed, COALESCE(per.requests, 0) AS requests, per.last_status
FROM assets a LEFT JOIN per ON per.asset = a.asset AND per.feed = a.feed
WHERE a.is_active AND NOT COALESCE(per.any_good, false)
