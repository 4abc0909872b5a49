WITH metrics AS {{front_month_metrics}}, candidates AS (
    SELECT *, 'long' AS side, price_chg_pct AS move FROM metrics
    UNION ALL
    SELECT *, 'short', -price_chg_pct FROM metrics WHERE price_chg_pct < 0
), scored AS (
    SELECT trade_date, side, symbol, expiry, close_px,
           (rank() OVER (market ORDER BY move) + (count(*) OVER (PARTITION BY trade_date, side, move) - 1) / 2)
               / count(*) OVER market * 100 AS price_rank,
           (rank() OVER (market ORDER BY turnover NULLS LAST)
               + (nullif(count(turnover) OVER (PARTITION BY trade_date, side, turnover), 0) - 1) / 2)
               / nullif(count(turnover) OVER market, 0) * 100 AS turnover_rank,
           (rank() OVER (market ORDER BY combined_oi_change)
               + (count(*) OVER (PARTITION BY trade_date, side, combined_oi_change) - 1) / 2)
               / count(*) OVER market * 100 AS oi_rank,
           round_even((4e-1 * price_rank + 4e-1 * turnover_rank + 2e-1 * oi_rank) * 10, 0) / 10 AS score
    FROM candidates
    WINDOW market AS (PARTITION BY trade_date, side)
)
SELECT *, row_number() OVER (PARTITION BY trade_date, side ORDER BY score DESC NULLS LAST, symbol)::INT AS rank
FROM scored
