-- One alert per active recipient when any rule fires.
WITH cur AS (
    SELECT asset, unix_ms,
           CASE WHEN isnan(price) OR isinf(price) THEN NULL ELSE price END AS price,
           CASE WHEN isnan(market_cap) OR isinf(market_cap) THEN NULL ELSE market_cap END AS market_cap,
           CASE WHEN isnan(volume) OR isinf(volume) THEN NULL ELSE volume END AS volume,
           row_number() OVER (PARTITION BY asset, unix_ms ORDER BY fetched_at DESC) AS rn
    FROM coin_ticks
), daily AS (
    SELECT asset, date, price FROM (
        SELECT asset, CAST(epoch_ms(unix_ms) AS DATE) AS date, price,
               row_number() OVER (PARTITION BY asset, CAST(epoch_ms(unix_ms) AS DATE) ORDER BY unix_ms) AS dn
        FROM cur WHERE rn = 1) WHERE dn = 1
), dd AS (
    SELECT asset, arg_max_null(price, date) AS current_price, max(price) AS ath_price FROM daily GROUP BY asset
), ddp AS (
    SELECT asset, current_price, ath_price,
           round_even((1 - current_price / nullif(ath_price, 0)) * 1000, 0) / 1000 AS percent_drawdown FROM dd
), major AS (
    SELECT asset, CAST(row_number() OVER (ORDER BY position, asset) - 1 AS INTEGER) AS position
    FROM (SELECT DISTINCT position, asset FROM universes WHERE universe = 'major')
), stable_page AS (
    SELECT asset, CAST(row_number() OVER (ORDER BY position, asset) - 1 AS INTEGER) AS position
    FROM (SELECT DISTINCT position, asset FROM universes WHERE universe = 'stable_page')
), t AS (
    SELECT *, CASE WHEN price = 0 THEN NULL ELSE market_cap / price END AS supply FROM cur
    WHERE rn = 1 AND (asset IN (SELECT asset FROM assets WHERE asset_class = 'stablecoin') OR asset = 'aurelix')
), ch AS (
    SELECT *, CAST(epoch_ms(unix_ms) AS DATE) AS date,
           CASE WHEN lag(supply) OVER w = 0 THEN NULL
                ELSE (supply - lag(supply) OVER w) / lag(supply) OVER w END AS supply_change,
           CASE WHEN lag(volume) OVER w = 0 THEN NULL
                ELSE (volume - lag(volume) OVER w) / lag(volume) OVER w END AS volume_change,
           row_number() OVER (PARTITION BY asset, CAST(epoch_ms(unix_ms) AS DATE) ORDER BY unix_ms) AS dn
    FROM t WINDOW w AS (PARTITION BY asset ORDER BY unix_ms)
), metrics AS (SELECT * FROM ch WHERE dn = 1),
summary AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY asset ORDER BY date DESC) AS ln FROM metrics) WHERE ln = 1
), anchor_days AS (SELECT DISTINCT date FROM daily WHERE asset = 'aurelix'),
series AS (
    SELECT 'drawdown' AS source, m.metric AS series, mj.position, mj.asset AS label,
           CASE m.metric WHEN 'current_price' THEN d.current_price WHEN 'ath_price' THEN d.ath_price
                ELSE d.percent_drawdown END AS value
    FROM major mj CROSS JOIN (SELECT unnest(['current_price', 'ath_price', 'percent_drawdown']) AS metric) m
    LEFT JOIN ddp d ON d.asset = mj.asset
    UNION ALL
    SELECT 'stablecoin_summary', c.col, sp.position, sp.asset,
           CASE c.col WHEN 'price' THEN s.price WHEN 'market_cap' THEN s.market_cap WHEN 'volume' THEN s.volume
                WHEN 'supply' THEN s.supply WHEN 'supply_change' THEN s.supply_change ELSE s.volume_change END
    FROM stable_page sp
    CROSS JOIN (SELECT unnest(['price', 'market_cap', 'volume', 'supply', 'supply_change', 'volume_change']) AS col) c
    LEFT JOIN summary s ON s.asset = sp.asset
    UNION ALL
    SELECT 'comparison', mj.asset,
           CAST(row_number() OVER (PARTITION BY mj.asset ORDER BY a.date) - 1 AS INTEGER),
           strftime(a.date, '%Y-%m-%d'), dl.price
    FROM (SELECT DISTINCT asset FROM major) mj CROSS JOIN anchor_days a
    LEFT JOIN daily dl ON dl.asset = mj.asset AND dl.date = a.date
), stats AS (
    SELECT source, series, CAST(count(*) AS INTEGER) AS entries, stddev_samp(value) AS sigma FROM series GROUP BY 1, 2
), bound AS (
    SELECT r.*, st.entries, st.sigma,
           CASE WHEN r.label IS NOT NULL THEN NULL
                WHEN r.position IS NOT NULL THEN CASE WHEN r.position >= 0 THEN r.position ELSE st.entries + r.position END
                ELSE st.entries - 1 END AS target
    FROM alert_rules r LEFT JOIN stats st ON st.source = r.source AND st.series = r.series
), picked AS (
    SELECT b.*,
           CASE WHEN b.label IS NOT NULL
                THEN (SELECT s.label FROM series s WHERE s.source = b.source AND s.series = b.series AND s.label = b.label ORDER BY s.position LIMIT 1)
                ELSE (SELECT s.label FROM series s WHERE s.source = b.source AND s.series = b.series AND s.position = b.target) END AS selected_label,
           CASE WHEN b.label IS NOT NULL
                THEN (SELECT s.value FROM series s WHERE s.source = b.source AND s.series = b.series AND s.label = b.label ORDER BY s.position LIMIT 1)
                ELSE (SELECT s.value FROM series s WHERE s.source = b.source AND s.series = b.series AND s.position = b.target) END AS entry_value
    FROM bound b
), report AS (
    SELECT metric,
           CASE WHEN mode = 'fixed' THEN threshold WHEN mode IN ('sigma', 'sigma_literal') THEN 2 * sigma END AS threshold,
           CASE WHEN mode = 'sigma_literal' THEN sigma WHEN mode IN ('fixed', 'sigma') THEN entry_value END AS current_level,
           description, mode
    FROM picked
), judged AS (
    SELECT metric, threshold, current_level, description,
           COALESCE(CASE WHEN mode = 'fixed' THEN current_level > threshold
                         ELSE abs(current_level) > abs(threshold) END, false) AS is_anomaly
    FROM report
),
fired AS (SELECT metric FROM judged WHERE is_anomaly),
body AS (
    SELECT 'The following anomalies have been identified: ' || string_agg(metric, ', ' ORDER BY metric)
           || chr(10) || chr(10) || 'See the dashboard for details.' || chr(10) || 'Happy hunting!' AS body
    FROM fired
)
SELECT DISTINCT 'alerts@dashboard.invalid' AS sender,
       lower(regexp_replace(recipient, '^\s+|\s+$', '', 'g')) AS recipient,
       'Anomaly Status Summary' AS subject, (SELECT body FROM body) AS body
FROM alert_recipients WHERE active AND EXISTS (SELECT 1 FROM fired)
