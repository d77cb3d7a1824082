-- Every universe member against the asset list and stored rows.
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
SELECT u.universe, u.position, u.asset, a.asset IS NOT NULL AS known, COALESCE(e.rows, 0) AS rows,
       e.first_day, e.last_day
FROM (SELECT DISTINCT * FROM universes) u
LEFT JOIN assets a ON a.asset = u.asset
LEFT JOIN extent e ON e.asset = a.asset AND e.feed = a.feed
