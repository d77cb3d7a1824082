-- Coin daily first-tick prices and stock current closes in one table.
WITH cur AS (
    SELECT asset, unix_ms,
           CASE WHEN isnan(price) OR isinf(price) THEN NULL ELSE price END AS price,
           row_number() OVER (PARTITION BY asset, unix_ms ORDER BY fetched_at DESC) AS rn
    FROM coin_ticks
), days AS (
    SELECT asset, CAST(epoch_ms(unix_ms) AS DATE) AS date, price,
           row_number() OVER (PARTITION BY asset, CAST(epoch_ms(unix_ms) AS DATE) ORDER BY unix_ms) AS dn
    FROM cur WHERE rn = 1
), bars AS (
    SELECT symbol, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                        THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day,
           CASE WHEN isnan(close) OR isinf(close) THEN NULL ELSE close END AS close, fetched_at
    FROM stock_bars
), stock AS (
    SELECT symbol, day, close,
           row_number() OVER (PARTITION BY symbol, day ORDER BY fetched_at DESC) AS rn
    FROM bars WHERE day IS NOT NULL
)
SELECT 'coin' AS source, asset, date, price FROM days WHERE dn = 1
UNION ALL
SELECT 'stock' AS source, symbol AS asset, day AS date, close AS price FROM stock WHERE rn = 1
