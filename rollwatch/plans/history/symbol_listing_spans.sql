WITH days AS (
    SELECT *, day_no - row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS run,
           min(trade_date) OVER (PARTITION BY symbol) AS listed_on,
           max(trade_date) OVER (PARTITION BY symbol) AS last_seen
    FROM premium_store JOIN {{stored_days}} USING (trade_date)
)
SELECT symbol, min(trade_date) AS first_date, max(trade_date) AS last_date, count(*) AS stored_days,
       CASE WHEN min(day_no) = 1 THEN 'from_start' WHEN first_date = listed_on THEN 'listed' ELSE 'resumed' END
           AS start_kind,
       CASE WHEN min(date_pos) = 1 THEN 'active' WHEN last_date = last_seen THEN 'delisted' ELSE 'suspended' END
           AS end_kind
FROM days
GROUP BY symbol, run, listed_on, last_seen
