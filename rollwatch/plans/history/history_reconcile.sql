WITH rebuilt AS {{premium_history_build}}
SELECT trade_date, symbol,
       CASE WHEN r.symbol IS NULL THEN 'only_stored' WHEN s.symbol IS NULL THEN 'only_rebuilt' ELSE 'changed' END
           AS status,
       s.current_px AS stored_current_px, s.next_current AS stored_next_current, s.far_next AS stored_far_next,
       r.current_px AS rebuilt_current_px, r.next_current AS rebuilt_next_current, r.far_next AS rebuilt_far_next
FROM premium_store s FULL JOIN rebuilt r USING (trade_date, symbol)
WHERE trade_date IN (SELECT trade_date FROM premium_store INTERSECT SELECT trade_date FROM rebuilt)
  AND (status <> 'changed'
       OR (s.current_px IS NULL) <> (r.current_px IS NULL) OR abs(s.current_px - r.current_px) > 1e-9
       OR (s.next_current IS NULL) <> (r.next_current IS NULL) OR abs(s.next_current - r.next_current) > 1e-9
       OR (s.far_next IS NULL) <> (r.far_next IS NULL) OR abs(s.far_next - r.far_next) > 1e-9)
