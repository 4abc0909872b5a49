-- However the stream is cut, it ends as the batch screen does.
SELECT * FROM {{buildup_backfill}}
