SELECT desk_id, try_strptime(file_name[12:19], '%Y%m%d')::DATE AS trade_date,
       row_number() OVER (PARTITION BY desk_id ORDER BY file_name DESC)::INT AS date_pos
FROM pick_files
WHERE regexp_full_match(file_name, 'BTST_PICKS_\d{8}\.csv') AND trade_date IS NOT NULL
