-- Ticks per coin and UTC day of the current history.
WITH cur AS (
    SELECT asset, unix_ms,
           CASE WHEN isnan(price) OR isinf(price) THEN NULL ELSE price END AS price,
           row_number() OVER (PARTITION BY asset, unix_ms ORDER BY fetched_at DESC) AS rn
    FROM coin_ticks
)
SELECT asset, CAST(epoch_ms(unix_ms) AS DATE) AS date,
       count(*) AS ticks, count(price) AS priced_ticks,
       min(unix_ms) AS first_ms, max(unix_ms) AS last_ms
FROM cur WHERE rn = 1
GROUP BY 1, 2
