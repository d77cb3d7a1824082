-- Highest daily price of each coin and the first day it was reached.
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
, m AS (SELECT asset, max(price) AS ath_price FROM daily GROUP BY asset)
SELECT m.asset, m.ath_price, (SELECT min(d.date) FROM daily d WHERE d.asset = m.asset AND d.price = m.ath_price) AS ath_date
FROM m
