SELECT trade_date, date_pos, count(*) AS stocks,
       count(*) FILTER (next_current >= 1) AS pos_strong,
       count(*) FILTER (next_current > 0 AND next_current < 1) AS pos_weak,
       count(*) FILTER (next_current = 0) AS flat,
       count(*) FILTER (next_current < 0 AND next_current > -1) AS neg_weak,
       count(*) FILTER (next_current <= -1) AS neg_strong,
       count(*) FILTER (next_current IS NULL) AS no_premium
FROM premium_store JOIN {{stored_days}} USING (trade_date)
GROUP BY ALL
