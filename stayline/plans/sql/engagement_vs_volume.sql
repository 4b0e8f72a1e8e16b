SELECT user_id, max(engagement_level) AS engagement_level, count(episode_number) AS episodes_watched
FROM watch_events
WHERE user_id IS NOT NULL
GROUP BY user_id
