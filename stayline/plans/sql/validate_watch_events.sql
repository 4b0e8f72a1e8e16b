SELECT event_id,
  CASE WHEN user_id IS NULL THEN 'missing_user'
       WHEN episode_number IS NULL OR episode_number < 1 THEN 'bad_episode'
       WHEN watch_time_sec IS NULL THEN 'missing_watch_time'
       WHEN completed_fraction IS NULL OR completed_fraction < 0 OR completed_fraction > 1 THEN 'bad_fraction'
       WHEN engagement_level IS NULL THEN 'missing_engagement' END AS reason
FROM watch_events
WHERE user_id IS NULL OR episode_number IS NULL OR episode_number < 1 OR watch_time_sec IS NULL
   OR completed_fraction IS NULL OR completed_fraction < 0 OR completed_fraction > 1 OR engagement_level IS NULL
