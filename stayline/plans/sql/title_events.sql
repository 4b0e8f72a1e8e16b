WITH t AS (
  SELECT item_title FROM watch_events WHERE item_title IS NOT NULL
  GROUP BY item_title ORDER BY count(*) DESC, item_title LIMIT 1)
SELECT * FROM watch_events
WHERE item_id = (SELECT min(item_id) FROM watch_events WHERE item_title = (SELECT item_title FROM t))
