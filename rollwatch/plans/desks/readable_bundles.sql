-- Each bundle once, as JSON; null if it cannot be read.
SELECT bundle_id, try_cast(any_value(json_text) AS JSON) AS bundle FROM pick_bundles GROUP BY bundle_id
