SELECT trade_date, symbol, m1_close AS current_px, next_current, far_next
FROM {{roll_premium_curves}}
SEMI JOIN (FROM {{stock_future_lines}} WHERE expiry_rank <= 3 AND close_px IS NOT NULL) USING (trade_date, symbol)
