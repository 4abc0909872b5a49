SELECT *, false AS reissued FROM {{buildup_backfill}} WHERE trade_date NOT IN (SELECT trade_date FROM reissued_quotes)
UNION ALL
(WITH daily_quotes AS {{latest_reissue_lines}} SELECT *, true FROM {{buildup_backfill}})
