WITH plays AS (
  SELECT user_id, game_name,
         CASE WHEN regexp_matches(trim(value), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(trim(value) AS DOUBLE))
              THEN TRY_CAST(trim(value) AS DOUBLE) ELSE 0.0 END AS v
  FROM play_records
  WHERE behavior = 'play' AND user_id IS NOT NULL AND game_name IS NOT NULL AND game_name <> ''),
users AS (
  SELECT user_id, round(sum(v), 6) AS total, count(*) AS plays, count(DISTINCT game_name) AS games
  FROM plays GROUP BY user_id),
s AS (
  SELECT user_id, 'total_playtime_value' AS feature, total AS value FROM users
  UNION ALL SELECT user_id, 'sessions', plays::DOUBLE FROM users
  UNION ALL SELECT user_id, 'unique_games', games::DOUBLE FROM users
  UNION ALL SELECT user_id, 'avg_session_length', total / plays FROM users
  UNION ALL SELECT user_id, 'playtime_per_game', total / games FROM users)
SELECT user_id, feature, value, avg(value) OVER (PARTITION BY feature) AS population_mean,
       cume_dist() OVER (PARTITION BY feature ORDER BY round(value, 6)) AS percentile
FROM s
