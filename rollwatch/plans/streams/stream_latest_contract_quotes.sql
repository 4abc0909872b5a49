SELECT contract, symbol, instrument_type, expiry, min(trade_date) OVER own AS first_date, trade_date AS last_date,
       close_px, oi, count(*) OVER own AS line_count
FROM daily_quotes
WHERE trade_date IS NOT NULL AND contract IS NOT NULL
WINDOW own AS (PARTITION BY contract)
QUALIFY row_number() OVER (own ORDER BY trade_date DESC, line_id) = 1
