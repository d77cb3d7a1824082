-- Coins grouped by strong 90-day return correlation (connected components).
WITH RECURSIVE cur AS (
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
cr AS (SELECT asset, date, rate_of_return AS x FROM returns WHERE source = 'coin' AND rate_of_return IS NOT NULL),
shared AS (
    SELECT a.asset AS asset_a, b.asset AS asset_b, a.date, a.x, b.x AS y,
           row_number() OVER (PARTITION BY a.asset, b.asset ORDER BY a.date DESC) AS rn
    FROM cr a JOIN cr b ON a.date = b.date AND a.asset <> b.asset
),
m AS (
    SELECT asset_a, asset_b, count(*) AS n, covar_pop(y, x) AS c, var_pop(x) AS vx, var_pop(y) AS vy
    FROM shared WHERE rn <= 90 GROUP BY 1, 2
),
corr AS (
    SELECT asset_a, asset_b, n, CASE WHEN vx * vy = 0 THEN NULL ELSE c / sqrt(vx * vy) END AS correlation FROM m
),
edges AS (SELECT asset_a AS src, asset_b AS dst FROM corr WHERE correlation >= 0.8 AND n >= 30),
nodes AS (SELECT DISTINCT asset FROM cr),
reach(asset, other) AS (
    SELECT asset, asset FROM nodes
    UNION
    SELECT r.asset, e.dst FROM reach r JOIN edges e ON e.src = r.other
),
grp AS (SELECT asset, min(other) AS group_id FROM reach GROUP BY asset)
SELECT asset, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM grp
