WITH RECURSIVE closes AS (
    SELECT symbol, trade_date, expiry, close_px, dense_rank() OVER (PARTITION BY symbol, trade_date ORDER BY expiry) AS leg
    FROM {{stock_future_lines}} WHERE expiry IS NOT NULL
    QUALIFY line_id = min(line_id) OVER (PARTITION BY symbol, trade_date, expiry)
), signals AS (
    SELECT n.symbol, n.trade_date AS entry_date, n.expiry AS near_expiry, f.expiry AS far_expiry,
           n.close_px AS near_close, f.close_px - n.close_px AS entry_spread, sign(entry_spread) AS direction
    FROM closes n JOIN closes f USING (symbol, trade_date)
    WHERE n.leg = 1 AND f.leg = 2 AND n.close_px > 0 AND f.close_px > 0
      AND abs(round_even((f.close_px - n.close_px) / n.close_px * 100 * 100, 0) / 100) >= 1
), outcomes AS (
    SELECT s.*, n.trade_date AS exit_date, f.close_px - n.close_px AS exit_spread,
           direction * round_even(exit_spread / n.close_px * 100 * 100, 0) / 100 < 1 AS reverted
    FROM signals s
    JOIN closes n ON n.symbol = s.symbol AND n.expiry = s.near_expiry AND n.trade_date >= s.entry_date
    JOIN closes f ON f.symbol = s.symbol AND f.expiry = s.far_expiry AND f.trade_date = n.trade_date
    WHERE n.close_px > 0 AND f.close_px > 0
    WINDOW trade AS (PARTITION BY s.symbol, s.entry_date)
    QUALIFY exit_date = coalesce(min(exit_date) FILTER (reverted) OVER trade, max(exit_date) OVER trade)
), taken AS (
    SELECT symbol, min(entry_date) AS entry_date FROM outcomes GROUP BY symbol
    UNION ALL
    SELECT later.symbol, min(later.entry_date)
    FROM taken JOIN outcomes ended USING (symbol, entry_date)
    JOIN outcomes later ON later.symbol = ended.symbol AND later.entry_date > ended.exit_date
    GROUP BY later.symbol
)
SELECT symbol, entry_date, if(direction > 0, 'short', 'long') AS side, near_expiry, far_expiry, exit_date, reverted,
       entry_spread, exit_spread, -direction * (exit_spread - entry_spread) / near_close * 100 AS return_pct
FROM taken JOIN outcomes USING (symbol, entry_date)
