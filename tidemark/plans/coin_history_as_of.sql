-- Coin history as known at 2023-01-01 00:00:00 UTC.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY asset, unix_ms ORDER BY fetched_at DESC) AS rn
    FROM coin_ticks
    WHERE fetched_at <= TIMESTAMPTZ '2023-01-01 00:00:00+00'
)
SELECT asset, unix_ms,
       CASE WHEN isnan(price) OR isinf(price) THEN NULL ELSE price END AS price,
       CASE WHEN isnan(market_cap) OR isinf(market_cap) THEN NULL ELSE market_cap END AS market_cap,
       CASE WHEN isnan(volume) OR isinf(volume) THEN NULL ELSE volume END AS volume,
       utc, fetched_at
FROM ranked WHERE rn = 1
