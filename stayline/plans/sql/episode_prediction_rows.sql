WITH scored AS (
  SELECT event_id, user_id, item_id, item_title, episode_number, completed_fraction, engagement_level,
         label_next_episode AS y_true, p_continue AS y_proba, CAST(p_continue >= 0.5 AS BIGINT) AS y_pred
  FROM watch_events WHERE p_continue IS NOT NULL),
busiest AS (SELECT item_id FROM watch_events GROUP BY item_id ORDER BY count(*) DESC, item_id LIMIT 1),
ep AS (SELECT episode_number FROM watch_events WHERE item_id = (SELECT item_id FROM busiest) AND episode_number IS NOT NULL
       GROUP BY episode_number ORDER BY count(*) DESC, episode_number LIMIT 1)
SELECT event_id, user_id, item_title, episode_number, completed_fraction, engagement_level, y_true, y_proba, y_pred
FROM scored
WHERE item_id = (SELECT item_id FROM busiest) AND episode_number = (SELECT episode_number FROM ep)
ORDER BY event_id, user_id, item_title, episode_number, completed_fraction, engagement_level, y_true, y_proba, y_pred
LIMIT 20
