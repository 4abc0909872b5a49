WITH paths AS (
    SELECT *,
           list(next_current) FILTER (next_current IS NOT NULL) OVER (PARTITION BY symbol ORDER BY trade_date) AS seen
    FROM premium_store
)
SELECT trade_date, symbol, next_current,
       list_reduce(seen, lambda average, premium: 2 / 11 * premium + (1 - 2 / 11) * average) AS smoothed
FROM paths
