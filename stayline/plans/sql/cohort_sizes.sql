SELECT CAST(first_watch AS DATE) AS cohort_date, count(*) AS cohort_size
FROM (SELECT user_id, min(watch_start_time) AS first_watch FROM watch_events
      WHERE user_id IS NOT NULL GROUP BY user_id) f
GROUP BY 1
