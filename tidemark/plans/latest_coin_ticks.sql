-- Each coin's latest current tick, NULL values kept.
WITH cur AS (
    SELECT asset, unix_ms,
           CASE WHEN isnan(price) OR isinf(price) THEN NULL ELSE price END AS price,
           CASE WHEN isnan(market_cap) OR isinf(market_cap) THEN NULL ELSE market_cap END AS market_cap,
           CASE WHEN isnan(volume) OR isinf(volume) THEN NULL ELSE volume END AS volume,
           utc,
           row_number() OVER (PARTITION BY asset, unix_ms ORDER BY fetched_at DESC) AS rn
    FROM coin_ticks
), last AS (
    SELECT *, row_number() OVER (PARTITION BY asset ORDER BY unix_ms DESC) AS ln FROM cur WHERE rn = 1
)
SELECT asset, unix_ms, price, market_cap, volume, utc FROM last WHERE ln = 1
