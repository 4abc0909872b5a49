WITH history AS (
    SELECT *, median(next_current) OVER (PARTITION BY trade_date) AS market_median FROM {{premium_history_build}}
)
SELECT trade_date, side, rank, symbol, score, next_current, far_next,
       CASE WHEN next_current >= 1 THEN 'pos-strong' WHEN next_current > 0 THEN 'pos'
            WHEN next_current <= -1 THEN 'neg-strong' WHEN next_current < 0 THEN 'neg' END AS next_band,
       market_median
FROM {{buildup_backfill}} JOIN history USING (trade_date, symbol)
