-- Profile of each coin's stored history.
WITH rows AS (
    SELECT *, CAST(epoch_ms(unix_ms) AS DATE) AS day FROM coin_ticks
), revised AS (
    SELECT asset, count(*) FILTER (WHERE versions > 1) AS revised_ticks
    FROM (SELECT asset, unix_ms, count(DISTINCT fetched_at) AS versions FROM rows GROUP BY 1, 2) GROUP BY 1
), distinct_rows AS (
    SELECT asset, count(*) AS n FROM (SELECT DISTINCT * FROM coin_ticks) GROUP BY 1
)
SELECT r.asset, count(*) AS raw_rows, count(DISTINCT unix_ms) AS ticks,
       count(*) - any_value(d.n) AS exact_repeats, any_value(v.revised_ticks) AS revised_ticks,
       count(*) FILTER (WHERE timezone('UTC', fetched_at) > make_timestamp(unix_ms * 1000) + INTERVAL 48 HOURS) AS late_rows,
       count(*) FILTER (WHERE price IS NULL OR isnan(price)) AS null_price,
       count(*) FILTER (WHERE volume = 0) AS zero_volume,
       count(DISTINCT day) AS days, min(day) AS first_day, max(day) AS last_day
FROM rows r JOIN revised v ON v.asset = r.asset JOIN distinct_rows d ON d.asset = r.asset
GROUP BY r.asset
