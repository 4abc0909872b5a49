WITH lines AS (
    SELECT *, greatest(loaded_at::DATE - trade_date, 0) AS days_late,
           1 = row_number() OVER (PARTITION BY trade_date, reported_date, instrument_type, symbol, expiry, contract,
                                               close_px, prev_close_px, spot_px, oi, oi_chg, turnover) AS is_first
    FROM daily_quotes WHERE trade_date IS NOT NULL
)
SELECT trade_date, coalesce(instrument_type, '') AS instrument_type, count(*) AS line_count,
       count(*) FILTER (is_first) AS distinct_lines, coalesce(sum(turnover) FILTER (is_first), 0) / 1e7 AS turnover_cr,
       count(*) FILTER (days_late > 0) AS late_lines, max(days_late)::INT AS max_days_late
FROM lines
GROUP BY 1, 2
