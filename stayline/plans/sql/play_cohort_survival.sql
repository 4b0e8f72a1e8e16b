WITH k AS (
  SELECT DISTINCT session_id, user_id, game_name, started_at,
         CASE WHEN isfinite(hours_played) THEN hours_played ELSE 0 END AS hours
  FROM game_sessions WHERE user_id IS NOT NULL),
f AS (SELECT user_id, min(started_at) AS first_at FROM k GROUP BY user_id),
d AS (
  SELECT k.user_id, CAST(first_at AS DATE) AS cohort_date, date_sub('day', first_at, started_at) AS days_since_first
  FROM k JOIN f USING (user_id)),
s AS (SELECT CAST(first_at AS DATE) AS cohort_date, count(*) AS cohort_size FROM f GROUP BY 1)
SELECT cohort_date, days_since_first, count(DISTINCT user_id) AS active_players, any_value(cohort_size) AS cohort_size,
       count(DISTINCT user_id) / any_value(cohort_size) AS survival_rate
FROM d JOIN s USING (cohort_date) GROUP BY cohort_date, days_since_first
