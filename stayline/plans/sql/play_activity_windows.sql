WITH k AS (
  SELECT DISTINCT session_id, user_id, game_name, started_at,
         CASE WHEN isfinite(hours_played) THEN hours_played ELSE 0 END AS hours
  FROM game_sessions WHERE user_id IS NOT NULL),
days AS (SELECT DISTINCT user_id, CAST(started_at AS DATE) AS d FROM k),
calendar AS (
  SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS activity_date FROM days)
SELECT activity_date,
       (SELECT count(DISTINCT session_id) FROM k WHERE CAST(started_at AS DATE) = activity_date) AS sessions,
       count(DISTINCT CASE WHEN d = activity_date THEN user_id END) AS active_1d,
       count(DISTINCT CASE WHEN d > activity_date - 7 THEN user_id END) AS active_7d,
       count(DISTINCT user_id) AS active_30d
FROM calendar LEFT JOIN days ON d <= activity_date AND d > activity_date - 30
GROUP BY activity_date
