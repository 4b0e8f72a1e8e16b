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
  SELECT sessions, unique_games,
         CAST((total_playtime_value > e[1])::INT + (total_playtime_value > e[2])::INT
              + (total_playtime_value > e[3])::INT + (total_playtime_value > e[4])::INT AS INTEGER) AS tier_rank
  FROM churn, edges),
m AS (
  SELECT tier_rank, 'sessions' AS measure, CAST(sessions AS DOUBLE) AS v FROM tiers
  UNION ALL SELECT tier_rank, 'unique_games', CAST(unique_games AS DOUBLE) FROM tiers),
q AS (
  SELECT tier_rank, measure, count(*) AS players, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
         quantile_cont(v, 0.75) AS q3
  FROM m GROUP BY tier_rank, measure)
SELECT tier_rank, ['Very Low', 'Low', 'Medium', 'High', 'Very High'][tier_rank + 1] AS tier, measure, players, q1, median, q3,
       min(CASE WHEN v >= q1 - 1.5 * (q3 - q1) THEN v END) AS whisker_low,
       max(CASE WHEN v <= q3 + 1.5 * (q3 - q1) THEN v END) AS whisker_high,
       count(CASE WHEN v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1) THEN 1 END) AS outliers
FROM m JOIN q USING (tier_rank, measure)
GROUP BY tier_rank, measure, players, q1, median, q3
