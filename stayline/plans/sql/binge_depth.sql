SELECT user_id, item_id, max(episode_number) AS max_episode
FROM watch_events
WHERE user_id IS NOT NULL
GROUP BY user_id, item_id
