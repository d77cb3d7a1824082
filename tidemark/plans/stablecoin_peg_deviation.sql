-- How often and how far each stablecoin's daily price left its peg.
WITH cur AS (
    SELECT asset, unix_ms,
           CASE WHEN isnan(price) OR isinf(price) THEN NULL ELSE price END AS price,
           row_number() OVER (PARTITION BY asset, unix_ms ORDER BY fetched_at DESC) AS rn
    FROM coin_ticks WHERE asset IN (SELECT asset FROM assets WHERE asset_class = 'stablecoin')
), daily AS (
    SELECT asset, date, price, abs(price - 1) AS dev FROM (
        SELECT asset, CAST(epoch_ms(unix_ms) AS DATE) AS date, price,
               row_number() OVER (PARTITION BY asset, CAST(epoch_ms(unix_ms) AS DATE) ORDER BY unix_ms) AS dn
        FROM cur WHERE rn = 1) WHERE dn = 1
), agg AS (
    SELECT asset, count(price) AS days, count(*) FILTER (WHERE dev > 0.02) AS days_off_peg,
           max(dev) AS max_abs_deviation
    FROM daily GROUP BY asset
)
SELECT a.asset, a.days, a.days_off_peg, a.max_abs_deviation,
       (SELECT min(d.date) FROM daily d WHERE d.asset = a.asset AND d.dev = a.max_abs_deviation) AS worst_date
FROM agg a
