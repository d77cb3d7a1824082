-- Stablecoin metrics aligned on the anchor's dates.
WITH coins AS (
    SELECT asset FROM assets WHERE asset_class = 'stablecoin' UNION SELECT 'aurelix'
), cur AS (
    SELECT asset, unix_ms,
           CASE WHEN isnan(price) OR isinf(price) THEN NULL ELSE price END AS price,
           CASE WHEN isnan(market_cap) OR isinf(market_cap) THEN NULL ELSE market_cap END AS market_cap,
           CASE WHEN isnan(volume) OR isinf(volume) THEN NULL ELSE volume END AS volume,
           row_number() OVER (PARTITION BY asset, unix_ms ORDER BY fetched_at DESC) AS rn
    FROM coin_ticks WHERE asset IN (SELECT asset FROM coins)
), t AS (
    SELECT *, CASE WHEN price = 0 THEN NULL ELSE market_cap / price END AS supply FROM cur WHERE rn = 1
), ch AS (
    SELECT *, CAST(epoch_ms(unix_ms) AS DATE) AS date,
           CASE WHEN lag(supply) OVER w = 0 THEN NULL
                ELSE (supply - lag(supply) OVER w) / lag(supply) OVER w END AS supply_change,
           CASE WHEN lag(volume) OVER w = 0 THEN NULL
                ELSE (volume - lag(volume) OVER w) / lag(volume) OVER w END AS volume_change,
           row_number() OVER (PARTITION BY asset, CAST(epoch_ms(unix_ms) AS DATE) ORDER BY unix_ms) AS dn
    FROM t WINDOW w AS (PARTITION BY asset ORDER BY unix_ms)
), metrics AS (
    SELECT asset, date, unix_ms, price, market_cap, volume, supply, supply_change, volume_change
    FROM ch WHERE dn = 1
),
anchor_days AS (SELECT DISTINCT date FROM metrics WHERE asset = 'aurelix'),
names AS (SELECT DISTINCT asset FROM metrics)
SELECT a.date, n.asset, m.price, m.market_cap, m.volume, m.supply, m.supply_change, m.volume_change
FROM anchor_days a CROSS JOIN names n LEFT JOIN metrics m ON m.asset = n.asset AND m.date = a.date
