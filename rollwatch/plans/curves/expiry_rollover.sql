WITH lines AS (
    SELECT *, min(expiry) OVER (PARTITION BY trade_date, symbol) AS front_expiry
    FROM {{stock_future_lines}} WHERE expiry IS NOT NULL
), stocks AS (
    SELECT trade_date, symbol, front_expiry, (front_expiry - trade_date)::INT AS days_to_expiry,
           coalesce(sum(oi), 0)::BIGINT AS total_oi,
           coalesce(sum(oi) FILTER (expiry > front_expiry), 0)::BIGINT AS later_oi
    FROM lines GROUP BY ALL
)
SELECT *, later_oi / nullif(total_oi, 0) * 100 AS rollover_pct,
       sum(later_oi) OVER market / nullif(sum(total_oi) OVER market, 0) * 100 AS market_rollover_pct
FROM stocks
WINDOW market AS (PARTITION BY trade_date)
