SELECT * EXCLUDE (expiry, reported_date), strftime(expiry, '%d-%b-%Y') AS expiry_label, reported_date
FROM {{buildup_backfill}}
WHERE trade_date = (SELECT max(trade_date) FROM daily_quotes)
