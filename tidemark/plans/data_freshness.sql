-- Age of each active asset's newest stored day as of 2025-01-01.
WITH extent AS (
    SELECT asset, 'coin_api' AS feed, count(*) AS rows,
           min(CAST(epoch_ms(unix_ms) AS DATE)) AS first_day, max(CAST(epoch_ms(unix_ms) AS DATE)) AS last_day
    FROM coin_ticks GROUP BY 1
    UNION ALL
    SELECT symbol, 'stock_api', count(*),
           min(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END),
           max(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END)
    FROM stock_bars GROUP BY 1
)
SELECT a.asset, a.feed, e.last_day, CAST(DATE '2025-01-01' - e.last_day AS INTEGER) AS age_days,
       COALESCE(DATE '2025-01-01' - e.last_day > 3, true) AS stale
FROM assets a LEFT JOIN extent e ON e.asset = a.asset AND e.feed = a.feed
WHERE a.is_active
