WITH known AS (
    SELECT *, arg_max(next_current, trade_date) OVER (PARTITION BY symbol) AS latest
    FROM premium_store JOIN {{stored_days}} USING (trade_date) WHERE next_current IS NOT NULL
), fits AS (
    SELECT x.symbol, x.latest, count(*) AS pairs,
           covar_pop(x.next_current, y.next_current) / nullif(var_pop(x.next_current), 0) AS slope,
           avg(y.next_current) - slope * avg(x.next_current) AS intercept
    FROM known x JOIN known y ON y.symbol = x.symbol AND y.day_no = x.day_no + 1
    GROUP BY x.symbol, x.latest
    HAVING count(*) >= 10 AND count(DISTINCT x.next_current) > 1
)
SELECT symbol, pairs, intercept, slope,
       CASE WHEN slope > 0.001 AND slope < 0.999 THEN intercept / (1 - slope) END AS long_run_premium,
       CASE WHEN slope > 0.001 AND slope < 0.999 THEN ln(0.5) / ln(slope) END AS half_life_days,
       intercept + slope * latest AS forecast
FROM fits
