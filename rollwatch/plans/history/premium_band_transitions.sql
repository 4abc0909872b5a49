WITH bands AS (
    SELECT symbol, day_no,
           CASE WHEN next_current IS NULL THEN 'missing' WHEN next_current >= 1 THEN 'pos-strong'
                WHEN next_current > 0 THEN 'pos' WHEN next_current <= -1 THEN 'neg-strong'
                WHEN next_current < 0 THEN 'neg' ELSE 'flat' END AS band
    FROM premium_store JOIN {{stored_days}} USING (trade_date)
)
SELECT earlier.band AS from_band, later.band AS to_band, count(*) AS transitions,
       count(DISTINCT later.symbol) AS symbols, count(*) / sum(count(*)) OVER (PARTITION BY earlier.band) AS share
FROM bands earlier JOIN bands later ON later.symbol = earlier.symbol AND later.day_no = earlier.day_no + 1
GROUP BY earlier.band, later.band
