SELECT search_text, trade_date, symbol, next_current, far_next
FROM premium_store
JOIN {{stored_days}} USING (trade_date)
JOIN (VALUES (' fin '), ('&'), ('_'), ('')) texts(search_text) ON contains(upper(symbol), upper(trim(search_text)))
WHERE date_pos <= 20
