SELECT trade_date, file_name, file_format, count(*) OVER (PARTITION BY trade_date) AS file_count
FROM {{landing_inventory}}
WHERE trade_date IS NOT NULL AND trade_date NOT IN (SELECT trade_date FROM premium_store)
QUALIFY row_number() OVER (PARTITION BY trade_date ORDER BY file_format = 'current' DESC, file_name DESC) = 1
