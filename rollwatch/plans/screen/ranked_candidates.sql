-- Every candidate, with the columns of a pick.
SELECT trade_date, side, rank, symbol, score, price_chg_pct, m.close_px, m.spot_px, futures_premium_pct,
       round_even(m.turnover / 1e7 * 100, 0) / 100 AS turnover_cr, combined_oi_change, oi_change_pct, m.expiry,
       reported_date
FROM {{buildup_scores}}
JOIN {{front_month_metrics}} m USING (trade_date, symbol)
JOIN {{stock_future_lines}} USING (trade_date, symbol)
WHERE expiry_rank = 1
