-- Daily price at positions 0, 1, -1 and -2 of each coin's series.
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
, pos AS (
    SELECT *, row_number() OVER (PARTITION BY asset ORDER BY date) - 1 AS fwd,
              -row_number() OVER (PARTITION BY asset ORDER BY date DESC) AS bwd
    FROM daily
), wanted AS (SELECT unnest([0, 1, -1, -2]) AS position)
SELECT asset, CAST(w.position AS INTEGER) AS position, date, price
FROM pos JOIN wanted w ON w.position = pos.fwd OR w.position = pos.bwd
