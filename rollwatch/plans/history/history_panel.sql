-- Every symbol of the history on every one of its days.
WITH slots AS (
    SELECT symbol, row_number() OVER (ORDER BY symbol) AS row_no,
           unnest((SELECT list(trade_date) FROM {{stored_days}})) AS trade_date
    FROM (SELECT DISTINCT symbol FROM premium_store)
)
SELECT * FROM slots JOIN {{stored_days}} USING (trade_date) LEFT JOIN premium_store USING (trade_date, symbol)
