SELECT desk_id, trade_date, row_number() OVER (PARTITION BY desk_id ORDER BY trade_date DESC)::INT AS date_pos,
       strftime(trade_date, '%d-%b-%Y') AS date_label,
       count(*) FILTER (side = 'long') AS long_picks, count(*) FILTER (side = 'short') AS short_picks
FROM {{pick_files_load}}
GROUP BY desk_id, trade_date
QUALIFY date_pos <= 7
