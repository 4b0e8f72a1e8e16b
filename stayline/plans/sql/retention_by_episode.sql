SELECT episode_number, count(*) AS events, avg(label_next_episode) AS continuation_rate
FROM watch_events
WHERE episode_number IS NOT NULL
GROUP BY episode_number
