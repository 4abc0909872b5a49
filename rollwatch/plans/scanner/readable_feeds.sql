-- Each feed once, as JSON; null if it cannot be read.
SELECT feed_id, try_cast(any_value(json_text) AS JSON) AS feed FROM scanner_feeds GROUP BY feed_id
