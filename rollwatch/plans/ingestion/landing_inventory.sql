SELECT file_name,
       CASE WHEN file_name GLOB 'DayReport_FO_*.csv' THEN 'current'
            WHEN regexp_full_match(file_name, 'fo\d{2}[A-Z]{3}\d{4}report\.csv') THEN 'legacy' ELSE 'other' END
           AS file_format,
       CASE file_format WHEN 'current' THEN try_strptime(regexp_extract(file_name, '\d{8}'), '%Y%m%d')
                        WHEN 'legacy' THEN try_strptime(file_name[3:11], '%d%b%Y') END::DATE AS trade_date,
       size_bytes, (landed_at::DATE - trade_date)::INT AS days_late
FROM landed_files
