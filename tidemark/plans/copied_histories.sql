-- For every asset the other one of its source that shares the most complete points with it.
WITH coins AS (
    SELECT 'coin' AS source, asset, [CAST(unix_ms AS DOUBLE), price, market_cap, volume] AS point FROM (
        SELECT asset, unix_ms,
               CASE WHEN isnan(price) OR isinf(price) THEN NULL ELSE price END AS price,
               CASE WHEN isnan(market_cap) OR isinf(market_cap) THEN NULL ELSE market_cap END AS market_cap,
               CASE WHEN isnan(volume) OR isinf(volume) THEN NULL ELSE volume END AS volume,
               row_number() OVER (PARTITION BY asset, unix_ms ORDER BY fetched_at DESC) AS rn
        FROM coin_ticks) WHERE rn = 1
), stocks AS (
    SELECT 'stock' AS source, symbol AS asset,
           list_transform([CAST(day - DATE '1970-01-01' AS DOUBLE), open, high, low, close, CAST(volume AS DOUBLE)],
                          lambda x: CASE WHEN isnan(x) THEN NULL ELSE x END) AS point FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, day ORDER BY fetched_at DESC) AS rn FROM (
            SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                           THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day FROM stock_bars)
        WHERE day IS NOT NULL) WHERE rn = 1
), points AS (
    SELECT *, len(list_filter(point, lambda x: x IS NULL)) = 0 AS whole FROM (SELECT * FROM coins UNION ALL SELECT * FROM stocks)
), pairs AS (
    SELECT a.source, a.asset, b.asset AS matched_asset, count(*) AS shared_points
    FROM points a JOIN points b ON a.source = b.source AND a.point = b.point AND a.asset != b.asset
    WHERE a.whole AND b.whole GROUP BY ALL
), best AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source, asset ORDER BY shared_points DESC, matched_asset) AS k FROM pairs) WHERE k = 1
), counts AS (SELECT source, asset, count(*) FILTER (whole) AS points FROM points GROUP BY ALL)
SELECT c.source, c.asset, c.points, b.matched_asset, coalesce(b.shared_points, 0) AS shared_points
FROM counts c LEFT JOIN best b ON b.source = c.source AND b.asset = c.asset
