SELECT count(*) AS events, count(DISTINCT user_id) AS viewers, count(DISTINCT item_id) AS items,
       min(episode_number) AS min_episode, max(episode_number) AS max_episode,
       min(watch_start_time) AS first_watch, max(watch_start_time) AS last_watch
FROM watch_events
