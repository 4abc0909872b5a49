SELECT * EXCLUDE (trade_date) FROM {{roll_premium_curves}} WHERE trade_date = DATE '2026-01-23'
