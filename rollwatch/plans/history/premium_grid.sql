-- printf rounds an exact tie to even, so ties are first rounded away from zero.
SELECT symbol, trade_date, row_no AS row_pos, date_pos, strftime(trade_date, '%d-%b-%y') AS date_label,
       coalesce(printf('%.1f', if(current_px * 4 % 1 = 0, round(current_px, 1) + 0e0, current_px)), '-') AS px_label,
       coalesce(printf('%.2f', if(next_current * 8 % 1 = 0, round(next_current, 2) + 0e0, next_current)), '-')
           AS next_label,
       coalesce(printf('%.2f', if(far_next * 8 % 1 = 0, round(far_next, 2) + 0e0, far_next)), '-') AS far_label,
       CASE WHEN next_current >= 1 THEN 'pos-strong' WHEN next_current > 0 THEN 'pos'
            WHEN next_current <= -1 THEN 'neg-strong' WHEN next_current < 0 THEN 'neg' END AS next_band,
       CASE WHEN far_next >= 1 THEN 'pos-strong' WHEN far_next > 0 THEN 'pos'
            WHEN far_next <= -1 THEN 'neg-strong' WHEN far_next < 0 THEN 'neg' END AS far_band
FROM {{history_panel}}
WHERE date_pos <= 10
