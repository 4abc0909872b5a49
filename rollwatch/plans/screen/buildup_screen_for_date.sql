SELECT * FROM {{ranked_candidates}} WHERE rank <= 10 AND trade_date = DATE '2026-03-24'
