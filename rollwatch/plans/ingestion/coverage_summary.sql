SELECT scope, min(trade_date) AS first_date, max(trade_date) AS last_date, count(*) AS weekdays,
       count(*) FILTER (status = 'new') AS new_days, count(*) FILTER (status = 'existing') AS existing_days,
       count(*) FILTER (status = 'no_data') AS no_data_days, count(*) FILTER (status = 'unreadable') AS unreadable_days
FROM (SELECT *, unnest(if(in_lookback, ['all', 'lookback'], ['all'])) AS scope FROM {{coverage_audit}})
GROUP BY scope
