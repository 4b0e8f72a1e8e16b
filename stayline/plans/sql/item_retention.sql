WITH busiest AS (
  SELECT item_id FROM watch_events GROUP BY item_id ORDER BY count(*) DESC, item_id LIMIT 1)
SELECT episode_number, count(*) AS events, avg(label_next_episode) AS continuation_rate
FROM watch_events
WHERE item_id = (SELECT item_id FROM busiest) AND episode_number IS NOT NULL
GROUP BY episode_number
