WITH hits AS (
    SELECT trade_date, symbol, count(DISTINCT feed_id) AS feeds
    FROM {{scanner_feed_load}} WHERE symbol IS NOT NULL GROUP BY ALL
)
SELECT hits.*, m.trade_date AS quote_date, (hits.trade_date - m.trade_date)::INT AS age_days,
       close_px, price_chg_pct, futures_premium_pct, oi_change_pct
FROM hits ASOF LEFT JOIN {{front_month_metrics}} m ON hits.symbol = m.symbol AND hits.trade_date >= m.trade_date
