WITH files AS {{landing_inventory}}, days AS (
    SELECT unnest(generate_series(least(min(trade_date), DATE '2026-04-03'), DATE '2026-04-17', INTERVAL 1 DAY))::DATE
        AS day
    FROM files
), counts AS (
    SELECT day, (SELECT count(*) FROM files WHERE trade_date = day) AS file_count,
           (SELECT count(*) FROM daily_quotes WHERE trade_date = day)
               + (SELECT count(*) FROM report_lines JOIN files USING (file_name)
                  WHERE trade_date = day AND line_text <> '')
               AS line_count,
           (SELECT count(*) FROM premium_store WHERE trade_date = day) AS stored_rows
    FROM days WHERE isodow(day) <= 5
)
SELECT day AS trade_date, day >= DATE '2026-04-03' AS in_lookback,
       CASE WHEN stored_rows > 0 THEN 'existing' WHEN line_count > 0 THEN 'new'
            WHEN file_count > 0 THEN 'unreadable' ELSE 'no_data' END AS status,
       file_count, line_count, stored_rows
FROM counts
