SELECT trade_date, symbol, next_current, count(*) OVER earlier::INT AS baseline_count,
       avg(next_current) OVER earlier AS baseline_mean,
       CASE WHEN baseline_count >= 5 AND min(next_current) OVER earlier < max(next_current) OVER earlier
            THEN (next_current - baseline_mean) / stddev_samp(next_current) OVER earlier END AS zscore
FROM premium_store
WHERE next_current IS NOT NULL
WINDOW earlier AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
