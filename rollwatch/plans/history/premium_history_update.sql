SELECT *, false AS added FROM premium_store
UNION ALL
SELECT *, true FROM {{premium_history_build}} WHERE trade_date NOT IN (SELECT trade_date FROM premium_store)
