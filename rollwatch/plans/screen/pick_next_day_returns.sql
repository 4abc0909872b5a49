SELECT trade_date, side, rank, symbol, score, expiry, close_px, exit_date, exit_px, return_pct
FROM {{candidate_returns}}
WHERE rank <= 5
