-- Pearson correlation of member returns for every ordered pair and lookback.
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
), members AS (SELECT DISTINCT asset FROM universes WHERE universe = 'correlation'),
mr AS (
    SELECT r.asset, r.date, r.rate_of_return AS x
    FROM returns r JOIN members m ON r.asset = m.asset
    WHERE r.rate_of_return IS NOT NULL
      AND r.source = CASE WHEN m.asset IN (SELECT asset FROM coin_ticks) THEN 'coin' ELSE 'stock' END
),
pairs AS (SELECT a.asset AS asset_a, b.asset AS asset_b FROM members a, members b WHERE a.asset <> b.asset),
lb AS (SELECT unnest([7, 30, 90, 365]) AS lookback),
shared AS (
    SELECT a.asset AS asset_a, b.asset AS asset_b, a.date, a.x, b.x AS y,
           row_number() OVER (PARTITION BY a.asset, b.asset ORDER BY a.date DESC) AS rn
    FROM mr a JOIN mr b ON a.date = b.date AND a.asset <> b.asset
),
win AS (
    SELECT p.asset_a, p.asset_b, l.lookback, s.x, s.y
    FROM pairs p CROSS JOIN lb l
    LEFT JOIN shared s ON s.asset_a = p.asset_a AND s.asset_b = p.asset_b AND s.rn <= l.lookback
),
means AS (SELECT asset_a, asset_b, lookback, count(x) AS n, avg(x) AS mx, avg(y) AS my FROM win GROUP BY 1, 2, 3),
dev AS (
    SELECT w.asset_a, w.asset_b, w.lookback, m.n,
           sum((w.x - m.mx) * (w.y - m.my)) AS sxy,
           sum((w.x - m.mx) * (w.x - m.mx)) AS sxx,
           sum((w.y - m.my) * (w.y - m.my)) AS syy
    FROM win w JOIN means m USING (asset_a, asset_b, lookback)
    GROUP BY 1, 2, 3, 4
)
SELECT CAST(lookback AS INTEGER) AS lookback, asset_a, asset_b,
       CASE WHEN n = 0 OR sxx * syy = 0 THEN NULL ELSE sxy / sqrt(sxx * syy) END AS correlation,
       n AS observations
FROM dev
UNION ALL
SELECT CAST(l.lookback AS INTEGER), m.asset, m.asset, 1.0, NULL FROM members m CROSS JOIN lb l
