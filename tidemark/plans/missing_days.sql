-- Runs of calendar days without ticks between each coin's first and last day.
WITH days AS (SELECT DISTINCT asset, CAST(epoch_ms(unix_ms) AS DATE) AS date FROM coin_ticks),
stepped AS (SELECT asset, date, lag(date) OVER (PARTITION BY asset ORDER BY date) AS prev FROM days)
SELECT asset, prev + 1 AS gap_start, date - 1 AS gap_end, CAST(date - prev - 1 AS INTEGER) AS missing_days
FROM stepped WHERE date - prev > 1
