-- The coin market without stablecoins as one index, weighted by each coin's previous market cap.
WITH RECURSIVE cur AS (
    SELECT asset, unix_ms,
           CASE WHEN isnan(price) OR isinf(price) THEN NULL ELSE price END AS price,
           CASE WHEN isnan(market_cap) OR isinf(market_cap) THEN NULL ELSE market_cap END AS market_cap,
           row_number() OVER (PARTITION BY asset, unix_ms ORDER BY fetched_at DESC) AS rn
    FROM coin_ticks
), daily AS (
    SELECT asset, date, price, market_cap FROM (
        SELECT *, CAST(epoch_ms(unix_ms) AS DATE) AS date,
               row_number() OVER (PARTITION BY asset, CAST(epoch_ms(unix_ms) AS DATE) ORDER BY unix_ms) AS dn
        FROM cur WHERE rn = 1) WHERE dn = 1
), moves AS (
    SELECT date, price, lag(price) OVER w AS before, lag(market_cap) OVER w AS weight FROM daily
    WHERE price > 0 AND market_cap > 0 AND asset NOT IN (SELECT asset FROM assets WHERE asset_class = 'stablecoin')
    WINDOW w AS (PARTITION BY asset ORDER BY date)
), days AS (
    SELECT date, count(before) AS coins, sum((price - before) / before * weight) / sum(weight) AS market_return,
           row_number() OVER (ORDER BY date) AS n
    FROM moves GROUP BY date
), steps AS (
    SELECT date, coins, market_return, n, CAST(100 AS DOUBLE) AS index_value FROM days WHERE n = 1
    UNION ALL
    SELECT d.date, d.coins, d.market_return, d.n, s.index_value * (1 + coalesce(d.market_return, 0))
    FROM steps s JOIN days d ON d.n = s.n + 1
)
SELECT date, coins, market_return, index_value FROM steps
