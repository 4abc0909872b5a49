SELECT desk_id, count(DISTINCT trade_date) AS dates, count(DISTINCT trade_date) FILTER (side = 'long') AS long_dates,
       count(DISTINCT trade_date) FILTER (side = 'short') AS short_dates, max(trade_date) AS latest_date
FROM {{pick_files_load}}
GROUP BY desk_id
