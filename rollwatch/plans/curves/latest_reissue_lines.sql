-- The lines of each day's reissue with the greatest file name.
SELECT * FROM reissued_quotes QUALIFY file_name = max(file_name) OVER (PARTITION BY trade_date)
