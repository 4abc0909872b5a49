SELECT trade_date,
       CASE WHEN price_chg_pct > 0 AND combined_oi_change > 0 THEN 'long_buildup'
            WHEN price_chg_pct < 0 AND combined_oi_change > 0 THEN 'short_buildup'
            WHEN price_chg_pct > 0 AND combined_oi_change < 0 THEN 'short_covering'
            WHEN price_chg_pct < 0 AND combined_oi_change < 0 THEN 'long_unwinding' ELSE 'flat' END AS regime,
       count(*) AS stocks, count(*) / sum(count(*)) OVER (PARTITION BY trade_date) AS stock_share,
       sum(combined_oi_change)::BIGINT AS net_oi_change, sum(coalesce(turnover, 0)) / 1e7 AS turnover_cr
FROM {{front_month_metrics}}
GROUP BY trade_date, regime
