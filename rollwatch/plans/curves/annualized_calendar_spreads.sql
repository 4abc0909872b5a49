WITH firsts AS (
    SELECT * FROM {{stock_future_lines}}
    WHERE expiry IS NOT NULL
    QUALIFY line_id = min(line_id) OVER (PARTITION BY trade_date, symbol, expiry)
), pairs AS (
    SELECT trade_date, symbol, expiry AS near_expiry, close_px AS near_px,
           lead(expiry) OVER along AS far_expiry, lead(close_px) OVER along AS far_px
    FROM firsts
    WINDOW along AS (PARTITION BY trade_date, symbol ORDER BY expiry)
)
SELECT trade_date, symbol, near_expiry, far_expiry, (far_expiry - near_expiry)::INT AS gap_days,
       CASE WHEN near_px > 0 AND far_px > 0 THEN far_px - near_px END AS spread_px,
       spread_px / nullif(near_px, 0) * 100 AS spread_pct,
       spread_pct * 365 / gap_days AS annual_pct
FROM pairs
WHERE far_expiry IS NOT NULL
