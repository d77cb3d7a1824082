-- Failing coin tick rows, one row per key and reason, with the number of copies.
WITH flagged AS (
    SELECT asset, unix_ms, fetched_at, unnest(list_filter([
        CASE WHEN price IS NULL OR isnan(price) OR isinf(price) OR price <= 0 THEN 'bad_price' END,
        CASE WHEN isnan(market_cap) OR isinf(market_cap) OR market_cap < 0 THEN 'bad_market_cap' END,
        CASE WHEN isnan(volume) OR isinf(volume) OR volume < 0 THEN 'bad_volume' END,
        CASE WHEN utc IS DISTINCT FROM strftime(make_timestamp(unix_ms * 1000), '%Y-%m-%d %H:%M:%S') THEN 'utc_mismatch' END,
        CASE WHEN make_timestamp(unix_ms * 1000) > timezone('UTC', fetched_at) OR unix_ms < 1230768000000 THEN 'bad_time' END
    ], lambda x: x IS NOT NULL)) AS reason
    FROM coin_ticks
)
SELECT asset, unix_ms, fetched_at, reason, count(*) AS copies FROM flagged GROUP BY 1, 2, 3, 4
