WITH k AS (
  SELECT DISTINCT session_id, user_id, started_at, CASE WHEN isfinite(hours_played) THEN hours_played ELSE 0 END AS hours
  FROM game_sessions WHERE user_id IS NOT NULL AND logged_at <= started_at + INTERVAL 168 HOUR),
g AS (
  SELECT *, lag(started_at) OVER (PARTITION BY user_id ORDER BY started_at, session_id) AS previous FROM k),
s AS (
  SELECT *, sum(CASE WHEN started_at >= previous + INTERVAL 720 HOUR THEN 1 ELSE 0 END)
              OVER (PARTITION BY user_id ORDER BY started_at, session_id) AS spell
  FROM g)
SELECT user_id, min(started_at) AS first_session_at, max(started_at) AS last_session_at, count(*) AS sessions,
       round(sum(hours), 6) AS total_playtime_value
FROM s GROUP BY user_id, spell
HAVING max(started_at) + INTERVAL 888 HOUR < (SELECT max(logged_at) FROM game_sessions)
