SELECT feed_id, trade_date, pos, symbol,
       row_number() OVER (hits ORDER BY coalesce(mcap, 0) DESC, pos)::INT AS mcap_desc,
       row_number() OVER (hits ORDER BY coalesce(mcap, 0), pos)::INT AS mcap_asc,
       row_number() OVER (hits ORDER BY coalesce(symbol, ''), pos)::INT AS symbol_asc,
       row_number() OVER (hits ORDER BY coalesce(symbol, '') DESC, pos)::INT AS symbol_desc,
       row_number() OVER (hits ORDER BY coalesce(sector, ''), pos)::INT AS sector_asc,
       row_number() OVER (hits ORDER BY coalesce(sector, '') DESC, pos)::INT AS sector_desc
FROM {{scanner_feed_load}}
WINDOW hits AS (PARTITION BY feed_id, trade_date)
