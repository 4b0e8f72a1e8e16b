WITH kept AS (
  SELECT * FROM watch_events
  WHERE user_id IS NOT NULL AND episode_number IS NOT NULL AND watch_time_sec IS NOT NULL
    AND completed_fraction IS NOT NULL AND engagement_level IS NOT NULL),
st AS (
  SELECT item_id, count(*) AS item_num_watch_events, count(DISTINCT user_id) AS item_num_users,
         avg(p_continue) AS item_mean_p_continue
  FROM kept GROUP BY item_id),
w1 AS (
  SELECT kept.*,
         row_number() OVER w - 1 AS user_prev_episodes,
         coalesce(avg(label_next_episode) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                  (SELECT avg(label_next_episode) FROM kept)) AS user_prev_cont_rate
  FROM kept
  WINDOW w AS (PARTITION BY user_id ORDER BY watch_start_time, event_id)),
f AS (
  SELECT event_id, user_id, item_id, item_title, watch_start_time, label_next_episode,
         episode_number, watch_time_sec, completed_fraction, engagement_level,
         st.item_num_watch_events, st.item_num_users, st.item_mean_p_continue,
         user_prev_episodes,
         row_number() OVER (PARTITION BY user_id, item_id ORDER BY watch_start_time, event_id, user_prev_episodes) - 1
           AS user_prev_episodes_this_item,
         user_prev_cont_rate
  FROM w1 JOIN st USING (item_id))
SELECT * FROM f
