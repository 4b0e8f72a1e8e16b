WITH busiest AS (
  SELECT item_id FROM watch_events GROUP BY item_id ORDER BY count(*) DESC, item_id LIMIT 1),
d AS (
  SELECT user_id, max(episode_number) AS max_episode
  FROM watch_events
  WHERE user_id IS NOT NULL AND item_id = (SELECT item_id FROM busiest)
  GROUP BY user_id)
SELECT max_episode, count(*) AS pairs FROM d WHERE max_episode IS NOT NULL GROUP BY max_episode
