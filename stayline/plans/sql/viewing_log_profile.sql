SELECT 1 AS position, 'event_id' AS column_name, 'bigint' AS data_type, count(event_id) AS non_null, count(*) AS rows FROM watch_events
UNION ALL
SELECT 2 AS position, 'user_id' AS column_name, 'bigint' AS data_type, count(user_id) AS non_null, count(*) AS rows FROM watch_events
UNION ALL
SELECT 3 AS position, 'engagement_level' AS column_name, 'double' AS data_type, count(engagement_level) AS non_null, count(*) AS rows FROM watch_events
UNION ALL
SELECT 4 AS position, 'item_id' AS column_name, 'bigint' AS data_type, count(item_id) AS non_null, count(*) AS rows FROM watch_events
UNION ALL
SELECT 5 AS position, 'item_title' AS column_name, 'string' AS data_type, count(item_title) AS non_null, count(*) AS rows FROM watch_events
UNION ALL
SELECT 6 AS position, 'episode_number' AS column_name, 'bigint' AS data_type, count(episode_number) AS non_null, count(*) AS rows FROM watch_events
UNION ALL
SELECT 7 AS position, 'watch_start_time' AS column_name, 'timestamp_ntz' AS data_type, count(watch_start_time) AS non_null, count(*) AS rows FROM watch_events
UNION ALL
SELECT 8 AS position, 'watch_time_sec' AS column_name, 'bigint' AS data_type, count(watch_time_sec) AS non_null, count(*) AS rows FROM watch_events
UNION ALL
SELECT 9 AS position, 'completed_fraction' AS column_name, 'double' AS data_type, count(completed_fraction) AS non_null, count(*) AS rows FROM watch_events
UNION ALL
SELECT 10 AS position, 'label_next_episode' AS column_name, 'bigint' AS data_type, count(label_next_episode) AS non_null, count(*) AS rows FROM watch_events
UNION ALL
SELECT 11 AS position, 'p_continue' AS column_name, 'double' AS data_type, count(p_continue) AS non_null, count(*) AS rows FROM watch_events
UNION ALL
SELECT 12 AS position, 'logged_at' AS column_name, 'timestamp_ntz' AS data_type, count(logged_at) AS non_null, count(*) AS rows FROM watch_events
