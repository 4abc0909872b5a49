SELECT row_no, symbol, flatten(list([current_px, next_current, far_next] ORDER BY date_pos)) AS cells,
       NULL AS header_line
FROM {{history_panel}}
GROUP BY row_no, symbol
UNION ALL
SELECT 0, NULL, NULL,
       concat('TckrSymb', string_agg(
           strftime(trade_date, ',%Y%m%d_current_px,%Y%m%d_next_current,%Y%m%d_far_next'), '' ORDER BY date_pos))
FROM {{stored_days}}
