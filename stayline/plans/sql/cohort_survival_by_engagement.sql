WITH v AS (
  SELECT user_id, max(engagement_level) AS e, min(watch_start_time) AS first_at
  FROM watch_events WHERE user_id IS NOT NULL GROUP BY user_id HAVING max(engagement_level) IS NOT NULL),
q AS (SELECT quantile_cont(e, [0.25, 0.5, 0.75]) AS edges FROM v),
r AS (
  SELECT user_id, first_at, CAST(first_at AS DATE) AS cohort_date,
         CASE WHEN e > edges[3] THEN 'Q4 (high)' WHEN e > edges[2] THEN 'Q3' WHEN e > edges[1] THEN 'Q2'
              ELSE 'Q1 (low)' END AS quartile
  FROM v, q),
s AS (SELECT cohort_date, quartile, count(*) AS cohort_size FROM r GROUP BY cohort_date, quartile)
SELECT cohort_date, quartile, date_sub('day', first_at, watch_start_time) AS days_since_first,
       count(DISTINCT user_id) AS active_users, any_value(cohort_size) AS cohort_size,
       count(DISTINCT user_id) / any_value(cohort_size) AS survival_rate
FROM watch_events JOIN r USING (user_id) JOIN s USING (cohort_date, quartile)
GROUP BY cohort_date, quartile, days_since_first
