WITH events AS (
    SELECT DISTINCT event_id, user_id, item_id, watch_start_time, label_next_episode, episode_number,
           watch_time_sec, completed_fraction, engagement_level
    FROM watch_events
    WHERE user_id IS NOT NULL AND episode_number IS NOT NULL AND watch_time_sec IS NOT NULL
      AND completed_fraction IS NOT NULL AND engagement_level IS NOT NULL
), marked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY item_id, user_id ORDER BY watch_start_time) = 1 AS INT) AS is_new
    FROM events
)
SELECT event_id, user_id, item_id, watch_start_time, label_next_episode, episode_number, watch_time_sec,
       completed_fraction, engagement_level,
       count(*) OVER item AS item_prev_events,
       CAST(coalesce(sum(is_new) OVER item, 0) AS BIGINT) AS item_prev_users,
       coalesce(avg(label_next_episode) OVER item, avg(label_next_episode) OVER everything) AS item_prev_cont_rate,
       count(*) OVER viewer AS user_prev_episodes,
       count(*) OVER pair AS user_prev_episodes_this_item,
       coalesce(avg(label_next_episode) OVER viewer, avg(label_next_episode) OVER everything) AS user_prev_cont_rate
FROM marked
WINDOW everything AS (ORDER BY watch_start_time
                      RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
       item AS (PARTITION BY item_id ORDER BY watch_start_time
                RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
       viewer AS (PARTITION BY user_id ORDER BY watch_start_time
                  RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
       pair AS (PARTITION BY user_id, item_id ORDER BY watch_start_time
                RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
