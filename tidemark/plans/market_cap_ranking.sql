WITH daily AS (
    SELECT asset, DATE '1970-01-01' + CAST(floor(unix_ms / 86400000.0) AS INTEGER) AS date, market_cap
    FROM coin_ticks
    WHERE unix_ms IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY asset, date ORDER BY unix_ms, fetched_at DESC NULLS LAST) = 1
)
SELECT CAST(date AS DATE) AS date, asset, market_cap,
    CAST(row_number() OVER (PARTITION BY date ORDER BY market_cap DESC, asset) AS INTEGER) AS rank,
    market_cap / nullif(sum(market_cap) OVER (PARTITION BY date), 0) AS share
FROM daily
WHERE isfinite(market_cap)
