WITH n AS (
  SELECT *, row_number() OVER (PARTITION BY event_id) - 1 AS copy_index FROM watch_events),
u AS (
  SELECT *, (('0x' || substr(md5(concat_ws('|', '42', 'sample', CAST(event_id AS VARCHAR), CAST(copy_index AS VARCHAR))), 1, 13))::BIGINT + 0.5) / 4503599627370496.0 AS u
  FROM n)
SELECT event_id, user_id, item_id, episode_number, label_next_episode, p_continue
FROM u ORDER BY u, event_id, copy_index LIMIT 8000
