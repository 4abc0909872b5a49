WITH lines AS (
    SELECT *, coalesce(sum(oi_chg) OVER stock, 0)::BIGINT AS combined_oi_change,
           coalesce(sum(oi - oi_chg) OVER stock, 0)::BIGINT AS combined_prev_oi
    FROM {{stock_future_lines}}
    WINDOW stock AS (PARTITION BY trade_date, symbol)
)
SELECT trade_date, symbol, expiry, close_px, prev_close_px, spot_px, turnover,
       round_even((close_px - prev_close_px) / prev_close_px * 100 * 100, 0) / 100 AS price_chg_pct,
       round_even((close_px - spot_px) / nullif(spot_px, 0) * 100 * 100, 0) / 100 AS futures_premium_pct,
       combined_oi_change, combined_prev_oi,
       round_even(combined_oi_change / nullif(combined_prev_oi, 0) * 100 * 100, 0) / 100 AS oi_change_pct
FROM lines
WHERE expiry_rank = 1 AND close_px > 0 AND prev_close_px > 0
