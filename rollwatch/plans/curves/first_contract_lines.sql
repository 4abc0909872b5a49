-- Each contract's first line of a day.
SELECT * FROM daily_quotes
WHERE trade_date IS NOT NULL AND contract IS NOT NULL
QUALIFY line_id = min(line_id) OVER (PARTITION BY trade_date, contract)
