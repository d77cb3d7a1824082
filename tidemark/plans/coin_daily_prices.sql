-- Daily first tick of the current coin history.
WITH cur AS (
    SELECT asset, unix_ms,
           CASE WHEN isnan(price) OR isinf(price) THEN NULL ELSE price END AS price,
           CASE WHEN isnan(market_cap) OR isinf(market_cap) THEN NULL ELSE market_cap END AS market_cap,
           CASE WHEN isnan(volume) OR isinf(volume) THEN NULL ELSE volume END AS volume,
           row_number() OVER (PARTITION BY asset, unix_ms ORDER BY fetched_at DESC) AS rn
    FROM coin_ticks
), days AS (
    SELECT *, CAST(epoch_ms(unix_ms) AS DATE) AS date,
           row_number() OVER (PARTITION BY asset, CAST(epoch_ms(unix_ms) AS DATE) ORDER BY unix_ms) AS dn
    FROM cur WHERE rn = 1
)
SELECT asset, date, unix_ms, price, market_cap, volume FROM days WHERE dn = 1
