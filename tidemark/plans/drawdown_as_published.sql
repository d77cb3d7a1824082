-- Every refresh of each coin's drawdown from the ticks stored by then, and today's drawdown of the same day.
WITH ticks AS (
    SELECT asset, unix_ms, fetched_at, CAST(epoch_ms(unix_ms) AS DATE) AS date, CAST(timezone('UTC', fetched_at) AS DATE) AS fetched,
           CASE WHEN isnan(price) OR isinf(price) THEN NULL ELSE price END AS price
    FROM coin_ticks
), refreshes AS (
    SELECT DISTINCT asset, fetched AS refresh_date FROM ticks
), known AS (
    SELECT r.asset, r.refresh_date, t.date, first(t.price ORDER BY t.unix_ms, t.fetched_at DESC) AS price
    FROM refreshes r JOIN ticks t ON t.asset = r.asset AND t.fetched <= r.refresh_date
    GROUP BY r.asset, r.refresh_date, t.date
), then_ AS (
    SELECT asset, refresh_date, max(date) AS last_day, arg_max_null(price, date) AS current_price, max(price) AS ath_price
    FROM known GROUP BY asset, refresh_date
), daily AS (
    SELECT asset, date, first(price ORDER BY unix_ms, fetched_at DESC) AS price FROM ticks GROUP BY asset, date
), today AS (
    SELECT asset, date, 1 - price / nullif(max(price) OVER (PARTITION BY asset ORDER BY date), 0) AS drawdown FROM daily
)
SELECT t.asset, refresh_date, last_day, current_price, ath_price,
       round_even((1 - current_price / nullif(ath_price, 0)) * 1000, 0) / 1000 AS percent_drawdown,
       round_even(drawdown * 1000, 0) / 1000 AS revised_drawdown
FROM then_ t LEFT JOIN today d ON d.asset = t.asset AND d.date = t.last_day
