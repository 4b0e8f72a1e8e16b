WITH k AS (
  SELECT DISTINCT session_id, user_id, game_name, started_at,
         CASE WHEN isfinite(hours_played) THEN hours_played ELSE 0 END AS hours
  FROM game_sessions WHERE user_id IS NOT NULL),
latest AS (
  SELECT user_id, game_name FROM k
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY started_at DESC, session_id DESC) = 1),
totals AS (
  SELECT user_id, min(started_at) AS first_session_at, max(started_at) AS last_session_at,
         count(*) AS sessions, round(sum(hours), 6) AS total_playtime_value
  FROM k GROUP BY user_id)
SELECT totals.*, game_name AS last_game FROM totals JOIN latest USING (user_id)
