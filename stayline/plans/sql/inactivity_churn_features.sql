WITH k AS (
  SELECT DISTINCT session_id, user_id, game_name, started_at,
         CASE WHEN isfinite(hours_played) THEN hours_played ELSE 0 END AS hours
  FROM game_sessions WHERE user_id IS NOT NULL),
c AS (SELECT max(started_at) - INTERVAL 720 HOUR AS cutoff FROM k),
b AS (
  SELECT user_id, round(sum(hours), 6) AS total, count(*) AS sessions,
         count(DISTINCT nullif(game_name, '')) AS games, max(started_at) AS last_at
  FROM k, c WHERE started_at <= cutoff GROUP BY user_id)
SELECT user_id, total AS total_playtime_value, sessions, games AS unique_games, total / sessions AS avg_session_length,
       total / greatest(games, 1) AS playtime_per_game, date_sub('day', last_at, cutoff) AS idle_days,
       CAST(user_id NOT IN (SELECT user_id FROM k, c WHERE started_at > cutoff) AS BIGINT) AS churned
FROM b, c
