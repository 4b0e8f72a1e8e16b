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
q AS (SELECT churned, count(*) AS players, quantile_cont(total_playtime_value, 0.25) AS q1, quantile_cont(total_playtime_value, 0.5) AS median,
             quantile_cont(total_playtime_value, 0.75) AS q3 FROM churn GROUP BY churned)
SELECT q.churned, q.players, q1, median, q3,
       min(CASE WHEN total_playtime_value >= q1 - 1.5 * (q3 - q1) THEN total_playtime_value END) AS whisker_low,
       max(CASE WHEN total_playtime_value <= q3 + 1.5 * (q3 - q1) THEN total_playtime_value END) AS whisker_high,
       count(CASE WHEN total_playtime_value < q1 - 1.5 * (q3 - q1) OR total_playtime_value > q3 + 1.5 * (q3 - q1) THEN 1 END) AS outliers
FROM churn JOIN q USING (churned)
GROUP BY q.churned, q.players, q1, median, q3
