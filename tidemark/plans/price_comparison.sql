-- Every coin's daily price on the anchor coin's calendar.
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
, anchor_days AS (SELECT DISTINCT date FROM daily WHERE asset = 'aurelix'),
assets AS (SELECT DISTINCT asset FROM daily)
SELECT a.date, s.asset, d.price
FROM anchor_days a CROSS JOIN assets s
LEFT JOIN daily d ON d.asset = s.asset AND d.date = a.date
