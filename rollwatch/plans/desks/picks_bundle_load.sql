WITH sections AS (
    SELECT bundle_id, unnest(['long', 'short']) AS side, unnest(bundle -> ['$.picks', '$.short_picks']) AS section
    FROM {{readable_bundles}}
), lists AS (
    SELECT *, unnest(json_keys(section)) AS stamp FROM sections
), picks AS (
    SELECT bundle_id, side, stamp, unnest(records) AS pick, generate_subscripts(records, 1)::INT AS pos
    FROM (SELECT bundle_id, side, stamp, json_extract(section, '$."' || stamp || '"') -> '$[*]' AS records
          FROM lists WHERE regexp_full_match(stamp, '\d{8}'))
)
SELECT bundle_id, try_strptime(stamp, '%Y%m%d')::DATE AS trade_date, side, pos,
       try_cast((pick -> 'rank')::VARCHAR AS INT) AS rank,
       pick ->> 'TckrSymb' AS symbol,
       try_cast((pick -> 'score')::VARCHAR AS DOUBLE) AS score,
       try_cast((pick -> 'price_chg_pct')::VARCHAR AS DOUBLE) AS price_chg_pct,
       try_cast((pick -> 'ClsPric')::VARCHAR AS DOUBLE) AS close_px,
       try_cast((pick -> 'UndrlygPric')::VARCHAR AS DOUBLE) AS spot_px,
       try_cast((pick -> 'futures_premium_pct')::VARCHAR AS DOUBLE) AS futures_premium_pct,
       try_cast((pick -> 'turnover_cr')::VARCHAR AS DOUBLE) AS turnover_cr,
       try_cast((pick -> 'combined_oi_change')::VARCHAR AS BIGINT) AS combined_oi_change,
       try_cast((pick -> 'oi_change_pct')::VARCHAR AS DOUBLE) AS oi_change_pct,
       pick ->> 'XpryDt' AS expiry_label,
       pick ->> 'TradDt' AS reported_date
FROM picks
WHERE trade_date IS NOT NULL
