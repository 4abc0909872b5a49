-- Stock-future lines, numbered per day and symbol by expiry and then file order.
SELECT *, row_number() OVER (PARTITION BY trade_date, symbol ORDER BY expiry NULLS LAST, line_id)::INT AS expiry_rank
FROM daily_quotes
WHERE instrument_type = 'STF' AND trade_date IS NOT NULL AND symbol IS NOT NULL
