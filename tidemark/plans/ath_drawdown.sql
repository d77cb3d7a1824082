-- Current price, all-time high and rounded drawdown of every coin.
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
, s AS (
    SELECT asset, arg_max_null(price, date) AS current_price, max(price) AS ath_price FROM daily GROUP BY asset
)
SELECT asset, current_price, ath_price,
       round_even((1 - current_price / nullif(ath_price, 0)) * 1000, 0) / 1000 AS percent_drawdown
FROM s
