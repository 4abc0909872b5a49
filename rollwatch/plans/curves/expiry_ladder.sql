SELECT line_id, trade_date, symbol, expiry_rank, expiry, (expiry - trade_date)::INT AS days_to_expiry,
       contract, close_px, oi
FROM {{stock_future_lines}}
