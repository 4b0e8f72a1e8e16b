SELECT DISTINCT CAST(min(watch_start_time) AS DATE) AS cohort_date
FROM watch_events WHERE user_id IS NOT NULL GROUP BY user_id
ORDER BY cohort_date
