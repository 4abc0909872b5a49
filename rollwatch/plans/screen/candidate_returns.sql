-- Every candidate with the overnight return that it would have had as a pick.
WITH days AS (
    SELECT trade_date, lead(trade_date) OVER (ORDER BY trade_date) AS exit_date
    FROM (SELECT DISTINCT trade_date FROM daily_quotes WHERE instrument_type = 'STF' AND trade_date IS NOT NULL)
), exits AS (
    SELECT trade_date AS exit_date, symbol, expiry, CASE WHEN close_px > 0 THEN close_px END AS exit_px
    FROM {{stock_future_lines}}
    QUALIFY line_id = min(line_id) OVER (PARTITION BY trade_date, symbol, expiry)
)
SELECT *, (exit_px - close_px) / close_px * 100 * if(side = 'long', 1, -1) AS return_pct
FROM {{buildup_scores}} JOIN days USING (trade_date) LEFT JOIN exits USING (exit_date, symbol, expiry)
