SELECT (expiry - trade_date)::INT AS days_to_expiry, count(*) AS observations,
       avg(futures_premium_pct) AS mean_premium, median(futures_premium_pct) AS median_premium,
       avg(abs(futures_premium_pct)) AS mean_abs_premium, avg((futures_premium_pct < 0)::INT) AS discount_share
FROM {{front_month_metrics}}
WHERE expiry IS NOT NULL AND futures_premium_pct IS NOT NULL
GROUP BY ALL
