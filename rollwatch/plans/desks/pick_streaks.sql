WITH records AS (
    SELECT *, dense_rank() OVER (PARTITION BY desk_id ORDER BY trade_date)
                  - dense_rank() OVER (PARTITION BY desk_id, side, symbol ORDER BY trade_date) AS run
    FROM {{pick_files_load}}
)
SELECT desk_id, side, symbol, min(trade_date) AS first_date, max(trade_date) AS last_date,
       count(DISTINCT trade_date) AS streak_days, min(rank) AS best_rank, max(score) AS best_score
FROM records
WHERE symbol IS NOT NULL
GROUP BY desk_id, side, symbol, run
HAVING streak_days >= 2
