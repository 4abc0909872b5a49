WITH members AS (
    SELECT trade_date, next_current, coalesce(sector, '') AS own_sector
    FROM {{premium_history_build}} LEFT JOIN {{stream_scanner_symbols}} USING (symbol)
    WHERE next_current IS NOT NULL
)
SELECT trade_date, grouping(own_sector) = 1 AS is_total, coalesce(own_sector, '') AS sector, count(*) AS stocks,
       count(*) FILTER (next_current < 0) AS backwardated, avg(next_current) AS mean_premium,
       median(next_current) AS median_premium
FROM members
GROUP BY GROUPING SETS ((trade_date, own_sector), (trade_date))
