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
edges AS (SELECT quantile_cont(total_playtime_value, [0.2, 0.4, 0.6, 0.8]) AS e FROM churn),
tiers AS (
  SELECT user_id, total_playtime_value, churned,
         CAST((total_playtime_value > e[1])::INT + (total_playtime_value > e[2])::INT
              + (total_playtime_value > e[3])::INT + (total_playtime_value > e[4])::INT AS INTEGER) AS tier_rank
  FROM churn, edges),
grid AS (SELECT * FROM (VALUES (0, 'Very Low'), (1, 'Low'), (2, 'Medium'), (3, 'High'), (4, 'Very High')) t(tier_rank, tier))
SELECT CAST(grid.tier_rank AS INTEGER) AS tier_rank, grid.tier, avg(tiers.churned) AS churn_rate FROM grid LEFT JOIN tiers USING (tier_rank) GROUP BY ALL
