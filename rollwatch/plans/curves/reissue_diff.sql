WITH was AS (
    SELECT * FROM {{first_contract_lines}} WHERE trade_date IN (SELECT trade_date FROM reissued_quotes)
), now AS (
    SELECT * FROM {{latest_reissue_lines}}
    WHERE contract IS NOT NULL
    QUALIFY line_id = min(line_id) OVER (PARTITION BY trade_date, contract)
)
SELECT trade_date, contract,
       CASE WHEN was.line_id IS NULL THEN 'added' WHEN now.line_id IS NULL THEN 'removed' ELSE 'changed' END AS status,
       was.close_px AS old_close, now.close_px AS new_close, was.oi AS old_oi, now.oi AS new_oi
FROM was FULL JOIN now USING (trade_date, contract)
WHERE status <> 'changed'
   OR was.close_px IS DISTINCT FROM now.close_px OR was.prev_close_px IS DISTINCT FROM now.prev_close_px
   OR was.spot_px IS DISTINCT FROM now.spot_px OR was.oi IS DISTINCT FROM now.oi
   OR was.oi_chg IS DISTINCT FROM now.oi_chg OR was.turnover IS DISTINCT FROM now.turnover
