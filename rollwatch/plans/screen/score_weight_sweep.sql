WITH trials AS (
    SELECT *, unnest([[40, 40, 20], [40, 20, 40], [20, 40, 40], [60, 20, 20], [20, 60, 20], [20, 20, 60]]) AS w
    FROM {{candidate_returns}}
), chosen AS (
    SELECT *,
           round_even((w[1] / 100 * price_rank + w[2] / 100 * turnover_rank + w[3] / 100 * oi_rank) * 10, 0) AS points
    FROM trials
    QUALIFY row_number() OVER (PARTITION BY w, trade_date, side ORDER BY points DESC NULLS LAST, symbol) <= 5
)
SELECT w[1] AS price_weight, w[2] AS turnover_weight, w[3] AS oi_weight, side, count(*) AS picks,
       count(*) FILTER (rank <= 5) AS shared_picks, count(return_pct) AS outcomes, avg(return_pct) AS mean_return_pct
FROM chosen
GROUP BY ALL
