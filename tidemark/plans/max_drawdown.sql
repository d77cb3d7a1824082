-- Worst peak-to-trough fall of each coin.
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
, c AS (
    SELECT asset, date, price,
           max(price) OVER (PARTITION BY asset ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_high
    FROM daily
), d AS (SELECT *, 1 - price / nullif(running_high, 0) AS drawdown FROM c),
worst AS (SELECT asset, max(drawdown) AS max_drawdown FROM d GROUP BY asset),
trough AS (
    SELECT w.asset, w.max_drawdown, min(d.date) AS trough_date
    FROM worst w LEFT JOIN d ON d.asset = w.asset AND d.drawdown = w.max_drawdown
    GROUP BY 1, 2
)
SELECT t.asset, t.max_drawdown,
       (SELECT min(p.date) FROM d p, d tr
         WHERE p.asset = t.asset AND tr.asset = t.asset AND tr.date = t.trough_date
           AND p.date <= t.trough_date AND p.price = tr.running_high) AS peak_date,
       t.trough_date
FROM trough t
