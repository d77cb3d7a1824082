-- Unbroken runs of daily rows on which a fixed drawdown rule fires for its coin.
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
), levels AS (
    SELECT asset, date, round_even((1 - price / nullif(max(price) OVER (
        PARTITION BY asset ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0)) * 1000, 0) / 1000 AS level
    FROM daily
), major AS (
    SELECT asset, row_number() OVER (ORDER BY position, asset) - 1 AS position, count(*) OVER () AS n
    FROM (SELECT min(position) AS position, asset FROM universes WHERE universe = 'major' GROUP BY asset)
), rules AS (
    SELECT r.metric, r.threshold, m.asset FROM alert_rules r JOIN major m
      ON CASE WHEN r.label IS NOT NULL THEN m.asset = r.label
              WHEN r.position IS NULL THEN m.position = m.n - 1
              WHEN r.position < 0 THEN m.position = m.n + r.position
              ELSE m.position = r.position END
    WHERE r.source = 'drawdown' AND r.series = 'percent_drawdown' AND r.mode = 'fixed'
), days AS (
    SELECT r.metric, r.asset, l.date, l.level, coalesce(l.level > r.threshold, false) AS fires,
           max(l.date) OVER (PARTITION BY r.metric) AS latest
    FROM rules r JOIN levels l ON l.asset = r.asset
), runs AS (SELECT *, count(*) FILTER (NOT fires) OVER (PARTITION BY metric ORDER BY date) AS run FROM days)
SELECT metric, asset, min(date) AS start_date, max(date) AS end_date, count(*) AS days, max(level) AS peak_level,
       max(date) = any_value(latest) AS ongoing
FROM runs WHERE fires GROUP BY metric, asset, run
