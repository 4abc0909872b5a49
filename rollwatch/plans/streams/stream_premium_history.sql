-- However the stream is cut, it ends as the batch build does.
SELECT * FROM {{premium_history_build}}
