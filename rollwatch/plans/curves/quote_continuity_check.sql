WITH days AS (
    SELECT trade_date, lag(trade_date) OVER (ORDER BY trade_date) AS prev_date
    FROM (SELECT DISTINCT trade_date FROM daily_quotes WHERE trade_date IS NOT NULL)
), lines AS {{first_contract_lines}}
SELECT today.trade_date, today.contract, prev_date,
       today.prev_close_px - earlier.close_px AS price_gap, today.oi - today.oi_chg - earlier.oi AS oi_gap
FROM lines today
JOIN days USING (trade_date)
JOIN lines earlier ON earlier.trade_date = prev_date AND earlier.contract = today.contract
WHERE abs(price_gap) > 0.005 OR oi_gap <> 0
