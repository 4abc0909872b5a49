SELECT * EXCLUDE (trade_date, side) FROM {{pick_files_load}} WHERE trade_date = DATE '2025-11-26' AND side = 'long'
