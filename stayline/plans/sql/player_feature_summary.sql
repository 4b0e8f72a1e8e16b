WITH plays AS (
  SELECT user_id, game_name,
         CASE WHEN regexp_matches(trim(value), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(trim(value) AS DOUBLE))
              THEN TRY_CAST(trim(value) AS DOUBLE) ELSE 0.0 END AS v
  FROM play_records
  WHERE behavior = 'play' AND user_id IS NOT NULL AND game_name IS NOT NULL AND game_name <> ''),
sessions AS (
  SELECT user_id, game_name, sum(v) AS total_playtime_value, count(*) AS sessions
  FROM plays GROUP BY user_id, game_name),
users AS (
  SELECT user_id, round(sum(total_playtime_value), 6) AS total_playtime_value,
         CAST(sum(sessions) AS BIGINT) AS sessions, count(*) AS unique_games
  FROM sessions GROUP BY user_id),
churn AS (
  SELECT user_id, total_playtime_value, sessions, unique_games,
         total_playtime_value / greatest(sessions, 1) AS avg_session_length,
         total_playtime_value / greatest(unique_games, 1) AS playtime_per_game,
         CAST(total_playtime_value <= (SELECT quantile_cont(total_playtime_value, 0.2) FROM users) AS BIGINT) AS churned
  FROM users),
s AS (
  SELECT 'total_playtime_value' AS feature, total_playtime_value::DOUBLE AS v FROM churn
  UNION ALL SELECT 'sessions', sessions::DOUBLE FROM churn
  UNION ALL SELECT 'unique_games', unique_games::DOUBLE FROM churn
  UNION ALL SELECT 'avg_session_length', avg_session_length FROM churn
  UNION ALL SELECT 'playtime_per_game', playtime_per_game FROM churn
  UNION ALL SELECT 'churned', churned::DOUBLE FROM churn)
SELECT feature, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM s GROUP BY feature
