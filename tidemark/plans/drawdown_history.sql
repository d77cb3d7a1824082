-- Running high and drawdown of every coin on every day.
WITH cur AS (
    SELECT asset, unix_ms,
           CASE WHEN isnan(price) OR isinf(price) THEN NULL ELSE price END AS price,
           row_number() OVER (PARTITION BY asset, unix_ms ORDER BY fetched_at DESC) AS rn
    FROM coin_ticks
), daily AS (
    SELECT asset, date, price FROM (
        SELECT asset, CAST(epoch_ms(unix_ms) AS DATE) AS date, price,
               row_number() OVER (PARTITION BY asset, CAST(epoch_ms(unix_ms) AS DATE) ORDER BY unix_ms) AS dn
        FROM cur WHERE rn = 1) WHERE dn = 1
)
, c AS (
    SELECT asset, date, price,
           max(price) OVER (PARTITION BY asset ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_high
    FROM daily
)
SELECT asset, date, price, running_high, 1 - price / nullif(running_high, 0) AS drawdown FROM c
