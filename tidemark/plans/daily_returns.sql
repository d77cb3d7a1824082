-- Daily rate of return of every coin and stock against its previous daily row.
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
)
SELECT source, asset, date, rate_of_return FROM returns
