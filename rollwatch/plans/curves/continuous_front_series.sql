WITH steps AS (
    SELECT *, row_number() OVER by_day AS step, lag(expiry) OVER by_day AS expiry_before
    FROM {{front_month_metrics}}
    WINDOW by_day AS (PARTITION BY symbol ORDER BY trade_date)
), levels AS (
    SELECT trade_date, symbol, expiry, close_px, step > 1 AND expiry IS DISTINCT FROM expiry_before AS rolled,
           100 * product(if(step > 1, close_px / prev_close_px, 1)) OVER (PARTITION BY symbol ORDER BY trade_date)
               AS index_level
    FROM steps
)
SELECT *, index_level * arg_max(close_px / index_level, trade_date) OVER (PARTITION BY symbol) AS adjusted_close
FROM levels
