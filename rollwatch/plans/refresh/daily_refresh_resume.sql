WITH days AS (
    SELECT trade_date, added, count(*) AS history_rows FROM {{premium_history_update}} GROUP BY ALL
), arrivals AS (
    SELECT trade_date, min(loaded_at) AS arrived_at FROM daily_quotes GROUP BY ALL
)
SELECT trade_date,
       CASE WHEN NOT added THEN 0 WHEN arrived_at < TIMESTAMP '2026-02-15' THEN 1 ELSE 2 END AS stored_by_run,
       history_rows, count(*) FILTER (side = 'long') AS long_picks, count(*) FILTER (side = 'short') AS short_picks
FROM days LEFT JOIN arrivals USING (trade_date) LEFT JOIN {{buildup_backfill}} USING (trade_date)
GROUP BY ALL
