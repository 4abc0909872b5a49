SELECT symbol, min(trade_date) AS first_date, max(trade_date) AS last_date, count(DISTINCT trade_date) AS hit_days,
       count(DISTINCT feed_id) AS feeds,
       last(mcap ORDER BY trade_date, feed_id, pos) FILTER (mcap IS NOT NULL) AS mcap,
       last(sector ORDER BY trade_date, feed_id, pos) FILTER (sector <> '') AS sector
FROM {{scanner_feed_load}}
WHERE symbol IS NOT NULL
GROUP BY symbol
