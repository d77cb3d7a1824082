-- Current stock bar per symbol and valid day, with its row index.
WITH dated AS (
    SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day
    FROM stock_bars
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY symbol, day ORDER BY fetched_at DESC) AS rn
    FROM dated WHERE day IS NOT NULL
)
SELECT symbol, day AS date,
       CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
       CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
       CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
       CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
       CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS adj_close,
       volume,
       CASE WHEN isnan(change_percent) THEN NULL ELSE change_percent END AS change_percent,
       fetched_at,
       CAST(row_number() OVER (PARTITION BY symbol ORDER BY day) - 1 AS INTEGER) AS row_index
FROM ranked WHERE rn = 1
