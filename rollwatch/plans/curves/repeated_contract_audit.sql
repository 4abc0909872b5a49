SELECT trade_date, contract, count(*) AS copies,
       count(DISTINCT (close_px, prev_close_px, spot_px, oi, oi_chg, turnover)) AS versions,
       count(*) FILTER (instrument_type = 'STF') AS stf_copies, min(line_id) AS first_line_id,
       min(close_px) AS min_close, max(close_px) AS max_close
FROM daily_quotes
WHERE trade_date IS NOT NULL AND contract IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
