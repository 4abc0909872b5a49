WITH lists AS (
    SELECT desk_id, try_strptime(file_name[12:19], '%Y%m%d')::DATE AS trade_date,
           if(file_name LIKE 'BTST%', 'long', 'short') AS side,
           -- Each non-empty line as the list of its unquoted fields.
           [[nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
             FOR field IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)]
            FOR line IN regexp_split_to_array(csv_text, '\r?\n') IF line <> ''] AS lines
    FROM pick_files
    WHERE regexp_full_match(file_name, '(BTST|STBT)_PICKS_\d{8}\.csv') AND trade_date IS NOT NULL
), records AS (
    SELECT desk_id, trade_date, side, generate_subscripts(lines[2:], 1)::INT AS pos,
           lines[1] AS header, unnest(lines[2:]) AS texts
    FROM lists
), typed AS (
    SELECT *, [if(isfinite(try_cast(text AS DOUBLE)), try_cast(text AS DOUBLE), NULL) FOR text IN texts] AS numbers,
           [if(try_cast(text AS DOUBLE) % 1 = 0, try_cast(text AS BIGINT), NULL) FOR text IN texts] AS wholes
    FROM records
)
SELECT desk_id, trade_date, side, pos,
       try_cast(wholes[list_position(header, 'rank')] AS INT) AS rank,
       texts[list_position(header, 'TckrSymb')] AS symbol,
       numbers[list_position(header, 'score')] AS score,
       numbers[list_position(header, 'price_chg_pct')] AS price_chg_pct,
       numbers[list_position(header, 'ClsPric')] AS close_px,
       numbers[list_position(header, 'UndrlygPric')] AS spot_px,
       numbers[list_position(header, 'futures_premium_pct')] AS futures_premium_pct,
       numbers[list_position(header, 'turnover_cr')] AS turnover_cr,
       wholes[list_position(header, 'combined_oi_change')] AS combined_oi_change,
       numbers[list_position(header, 'oi_change_pct')] AS oi_change_pct,
       texts[list_position(header, 'XpryDt')] AS expiry_label,
       texts[list_position(header, 'TradDt')] AS reported_date
FROM typed
