-- Each coin's last 30 daily rows.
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
SELECT asset, date, price, CAST(rows_from_end AS INTEGER) AS rows_from_end FROM (
    SELECT *, row_number() OVER (PARTITION BY asset ORDER BY date DESC) AS rows_from_end FROM daily)
WHERE rows_from_end <= 30
