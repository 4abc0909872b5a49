WITH scopes AS (
    SELECT 'all' AS scope, count(DISTINCT symbol) AS symbol_count, count(DISTINCT trade_date) AS date_count,
           3 * date_count AS column_count, max(trade_date) AS latest_date
    FROM premium_store
    UNION ALL
    SELECT 'view', count(DISTINCT symbol) FILTER (contains(upper(symbol), 'FIN')),
           least(10, count(DISTINCT trade_date)) AS shown, 2 * shown, max(trade_date)
    FROM premium_store
)
SELECT *, coalesce(strftime(latest_date, '%d-%b-%y'), 'N/A') AS latest_label FROM scopes
