WITH days AS (
    SELECT day::DATE AS trade_date, 'fo' || upper(strftime(day, '%d%b%Y')) || 'report.csv.zip' AS legacy_name
    FROM generate_series(DATE '2025-10-01', DATE '2026-04-17', INTERVAL 1 DAY) days(day)
    WHERE isodow(day) <= 5
)
SELECT trade_date, 'content/fo/' || legacy_name AS legacy_path,
       strftime(trade_date, 'content/fo/DayReport_FO_0_0_0_%Y%m%d_F_0000.csv.zip') AS current_path,
       'content/historical/DERIVATIVES/' || upper(strftime(trade_date, '%Y/%b/')) || legacy_name AS historical_path
FROM days ANTI JOIN {{landing_inventory}} USING (trade_date)
