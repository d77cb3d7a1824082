-- The current coin history as written to and read back from per-asset CSV files.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY asset, unix_ms ORDER BY fetched_at DESC) AS rn
    FROM coin_ticks
)
SELECT asset, unix_ms AS unix,
       CASE WHEN isnan(price) OR isinf(price) THEN NULL ELSE price END AS price,
       CASE WHEN isnan(market_cap) OR isinf(market_cap) THEN NULL ELSE market_cap END AS market_cap,
       CASE WHEN isnan(volume) OR isinf(volume) THEN NULL ELSE volume END AS volume,
       utc
FROM ranked WHERE rn = 1
