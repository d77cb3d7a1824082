-- Failing stock bar rows, one row per key and reason, with the number of copies.
WITH dated AS (
    SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day
    FROM stock_bars
), flagged AS (
    SELECT symbol, date, fetched_at, unnest(list_filter([
        CASE WHEN day IS NULL THEN 'bad_date' END,
        CASE WHEN isodow(day) IN (6, 7) THEN 'weekend' END,
        CASE WHEN close IS NULL OR isnan(close) OR close <= 0 THEN 'bad_close' END,
        CASE WHEN (low IS NOT NULL AND high IS NOT NULL AND close IS NOT NULL AND NOT (low <= close AND close <= high))
                  OR low > high THEN 'inconsistent_bar' END
    ], lambda x: x IS NOT NULL)) AS reason
    FROM dated
)
SELECT symbol, date, fetched_at, reason, count(*) AS copies FROM flagged GROUP BY 1, 2, 3, 4
