WITH lists AS (
    SELECT feed_id, unnest(json_keys(feed, '$.picks')) AS stamp, feed -> '$.picks' AS picks FROM {{readable_feeds}}
), hits AS (
    SELECT feed_id, stamp, unnest(records) AS hit, generate_subscripts(records, 1)::INT AS pos
    FROM (SELECT feed_id, stamp, json_extract(picks, '$."' || stamp || '"') -> '$[*]' AS records
          FROM lists WHERE regexp_full_match(stamp, '\d{8}'))
)
SELECT feed_id, try_strptime(stamp, '%Y%m%d')::DATE AS trade_date, pos, hit ->> 'symbol' AS symbol,
       try_cast((hit -> 'mcap')::VARCHAR AS DOUBLE) AS mcap, hit ->> 'sector' AS sector
FROM hits
WHERE trade_date IS NOT NULL
