WITH t AS (
  SELECT item_id FROM (SELECT item_id, item_title, count(user_id) AS views
                       FROM watch_events WHERE item_title IS NOT NULL GROUP BY item_id, item_title) p
  ORDER BY views DESC, item_id, item_title LIMIT 5)
SELECT item_title, episode_number, count(*) AS events, avg(label_next_episode) AS continuation_rate
FROM watch_events
WHERE item_id IN (SELECT item_id FROM t) AND item_title IS NOT NULL AND episode_number IS NOT NULL
GROUP BY item_title, episode_number
