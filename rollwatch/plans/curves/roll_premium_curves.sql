WITH legs AS (SELECT trade_date, symbol, expiry_rank, contract, nullif(close_px, 0) AS px FROM {{stock_future_lines}})
SELECT m1.trade_date, m1.symbol, m1.contract AS m1_contract, m1.px AS m1_close,
       m2.contract AS m2_contract, m2.px AS m2_close,
       round_even((m2.px - m1.px) / m1.px * 100 * 100, 0) / 100 AS next_current,
       m3.contract AS m3_contract, m3.px AS m3_close,
       round_even((m3.px - m2.px) / m2.px * 100 * 100, 0) / 100 AS far_next,
       rank() OVER (PARTITION BY m1.trade_date ORDER BY next_current DESC NULLS LAST)::INT AS premium_rank
FROM legs m1
LEFT JOIN legs m2 ON m2.trade_date = m1.trade_date AND m2.symbol = m1.symbol AND m2.expiry_rank = 2
LEFT JOIN legs m3 ON m3.trade_date = m1.trade_date AND m3.symbol = m1.symbol AND m3.expiry_rank = 3
WHERE m1.expiry_rank = 1
