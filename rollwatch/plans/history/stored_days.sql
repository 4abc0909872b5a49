-- The history's days, numbered from the oldest and from the newest.
SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS day_no,
       row_number() OVER (ORDER BY trade_date DESC)::INT AS date_pos
FROM (SELECT DISTINCT trade_date FROM premium_store)
