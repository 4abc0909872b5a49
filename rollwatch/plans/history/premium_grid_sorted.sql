SELECT symbol, next_current,
       row_number() OVER (ORDER BY coalesce(next_current, 0) DESC, symbol) AS pos_desc,
       row_number() OVER (ORDER BY coalesce(next_current, 0), symbol) AS pos_asc
FROM {{history_panel}}
WHERE date_pos = 1
