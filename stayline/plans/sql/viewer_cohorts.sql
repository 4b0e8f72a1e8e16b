WITH f AS (
  SELECT user_id, min(watch_start_time) AS first_watch FROM watch_events
  WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT w.event_id, w.user_id, f.first_watch, CAST(f.first_watch AS DATE) AS cohort_date,
       date_sub('day', f.first_watch, w.watch_start_time) AS days_since_first
FROM watch_events w JOIN f USING (user_id)
