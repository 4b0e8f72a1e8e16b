WITH busiest AS (
  SELECT item_id FROM watch_events GROUP BY item_id ORDER BY count(*) DESC, item_id LIMIT 1)
SELECT (SELECT item_id FROM busiest) AS item_id, count(DISTINCT user_id) AS viewers, count(*) AS events,
       max(episode_number) AS max_episode
FROM watch_events
WHERE item_id = (SELECT item_id FROM busiest)
