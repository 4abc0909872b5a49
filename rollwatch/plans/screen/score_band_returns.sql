SELECT side, least(floor(score / 10) * 10, 90)::INT AS score_band, count(*) AS candidates,
       count(return_pct) AS outcomes, avg(return_pct) AS mean_return_pct, avg((return_pct > 0)::INT) AS win_rate
FROM {{candidate_returns}}
WHERE score IS NOT NULL
GROUP BY ALL
