SELECT DISTINCT item_id, item_title FROM watch_events ORDER BY item_title NULLS FIRST, item_id
