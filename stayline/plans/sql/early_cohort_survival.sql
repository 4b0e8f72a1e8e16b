WITH f AS (
  SELECT user_id, min(watch_start_time) AS first_watch FROM watch_events
  WHERE user_id IS NOT NULL GROUP BY user_id),
c AS (
  SELECT w.user_id, CAST(f.first_watch AS DATE) AS cohort_date,
         date_sub('day', f.first_watch, w.watch_start_time) AS days_since_first
  FROM watch_events w JOIN f USING (user_id)),
a AS (
  SELECT cohort_date, days_since_first, count(DISTINCT user_id) AS active_users
  FROM c GROUP BY cohort_date, days_since_first),
s AS (SELECT CAST(first_watch AS DATE) AS cohort_date, count(*) AS cohort_size FROM f GROUP BY 1),
e AS (SELECT cohort_date FROM s ORDER BY cohort_date LIMIT 3)
SELECT a.cohort_date, days_since_first, active_users, cohort_size,
       active_users / cohort_size AS survival_rate
FROM a JOIN s USING (cohort_date)
WHERE a.cohort_date IN (SELECT cohort_date FROM e)
