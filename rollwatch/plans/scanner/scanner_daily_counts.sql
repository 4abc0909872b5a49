WITH listed AS (
    SELECT feed_id, feed, unnest(stamps) AS stamp, generate_subscripts(stamps, 1)::INT AS date_pos
    FROM (SELECT *, feed ->> '$.dates[*]' AS stamps FROM {{readable_feeds}})
), lists AS (
    SELECT *, json_extract(feed, '$.picks."' || stamp || '"') AS records
    FROM listed WHERE regexp_full_match(stamp, '\d{8}')
)
SELECT feed_id, date_pos, try_strptime(stamp, '%Y%m%d')::DATE AS trade_date,
       CASE WHEN json_type(records) = 'ARRAY' THEN json_array_length(records)::INT END AS hits
FROM lists
WHERE trade_date IS NOT NULL
