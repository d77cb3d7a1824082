WITH ticks AS (
    SELECT asset, unix_ms, price
    FROM coin_ticks
    WHERE unix_ms IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY asset, unix_ms ORDER BY fetched_at DESC NULLS LAST) = 1
),
priced AS (
    SELECT *, DATE '1970-01-01' + CAST(floor(unix_ms / 86400000.0) AS INTEGER) AS day
    FROM ticks
    WHERE isfinite(price)
),
spans AS (
    SELECT *, 'day' AS period, CAST(day AS DATE) AS start_date FROM priced
    UNION ALL
    SELECT *, 'week', CAST(date_trunc('week', day) AS DATE) FROM priced
    UNION ALL
    SELECT *, 'month', CAST(date_trunc('month', day) AS DATE) FROM priced
)
SELECT asset, period, start_date,
    arg_min(price, unix_ms) AS open, max(price) AS high, min(price) AS low, arg_max(price, unix_ms) AS close,
    count(*) AS ticks
FROM spans
GROUP BY asset, period, start_date
