-- Beta of every coin and stock to the anchor coin.
WITH cur AS (
    SELECT asset, unix_ms,
           CASE WHEN isnan(price) OR isinf(price) THEN NULL ELSE price END AS price,
           row_number() OVER (PARTITION BY asset, unix_ms ORDER BY fetched_at DESC) AS rn
    FROM coin_ticks
), bars AS (
    SELECT symbol, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                        THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day,
           CASE WHEN isnan(close) OR isinf(close) THEN NULL ELSE close END AS close, fetched_at
    FROM stock_bars
), unified AS (
    SELECT 'coin' AS source, asset, date, price FROM (
        SELECT asset, CAST(epoch_ms(unix_ms) AS DATE) AS date, price,
               row_number() OVER (PARTITION BY asset, CAST(epoch_ms(unix_ms) AS DATE) ORDER BY unix_ms) AS dn
        FROM cur WHERE rn = 1) WHERE dn = 1
    UNION ALL
    SELECT 'stock', symbol, day, close FROM (
        SELECT symbol, day, close, row_number() OVER (PARTITION BY symbol, day ORDER BY fetched_at DESC) AS rn
        FROM bars WHERE day IS NOT NULL) WHERE rn = 1
), returns AS (
    SELECT source, asset, date,
           CASE WHEN lag(price) OVER w = 0 THEN NULL
                ELSE (price - lag(price) OVER w) / lag(price) OVER w END AS rate_of_return
    FROM unified WINDOW w AS (PARTITION BY source, asset ORDER BY date)
),
anchor AS (SELECT date, rate_of_return AS x FROM returns WHERE source = 'coin' AND asset = 'aurelix' AND rate_of_return IS NOT NULL),
others AS (SELECT DISTINCT source, asset FROM returns WHERE NOT (source = 'coin' AND asset = 'aurelix')),
lb AS (SELECT unnest([90, 365]) AS lookback),
shared AS (
    SELECT r.source, r.asset, r.date, a.x, r.rate_of_return AS y,
           row_number() OVER (PARTITION BY r.source, r.asset ORDER BY r.date DESC) AS rn
    FROM returns r JOIN anchor a ON a.date = r.date
    WHERE r.rate_of_return IS NOT NULL AND NOT (r.source = 'coin' AND r.asset = 'aurelix')
),
win AS (
    SELECT o.source, o.asset, l.lookback, s.x, s.y
    FROM others o CROSS JOIN lb l
    LEFT JOIN shared s ON s.source = o.source AND s.asset = o.asset AND s.rn <= l.lookback
),
m AS (
    SELECT source, asset, lookback, count(x) AS n, covar_pop(y, x) AS c, var_pop(x) AS vx, var_pop(y) AS vy
    FROM win GROUP BY 1, 2, 3
)
SELECT source, asset, CAST(lookback AS INTEGER) AS lookback,
       CASE WHEN n = 0 OR vx = 0 THEN NULL ELSE c / vx END AS beta, n AS observations
FROM m
