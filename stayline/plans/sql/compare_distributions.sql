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
we AS (SELECT CAST(watch_time_sec AS DOUBLE) AS x FROM watch_events WHERE watch_time_sec IS NOT NULL),
v_r AS (
  SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
         CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
  FROM we),
v_b AS (
  SELECT CAST(i AS INTEGER) AS bin, lo + i * ((hi - lo) / 50) AS lower,
         CASE WHEN i = 49 THEN hi ELSE lo + (i + 1) * ((hi - lo) / 50) END AS upper
  FROM v_r, range(50) t(i)),
v_h AS (
  SELECT bin, lower, upper,
         (SELECT count(*) FROM we WHERE x >= b.lower AND (x < b.upper OR (b.bin = 49 AND x <= b.upper))) AS rows
  FROM v_b b),
p_r AS (
  SELECT CASE WHEN min(total_playtime_value) = max(total_playtime_value) THEN min(total_playtime_value) - 0.5 ELSE min(total_playtime_value) END AS lo,
         CASE WHEN min(total_playtime_value) = max(total_playtime_value) THEN max(total_playtime_value) + 0.5 ELSE max(total_playtime_value) END AS hi
  FROM churn),
p_b AS (
  SELECT CAST(i AS INTEGER) AS bin, lo + i * ((hi - lo) / 50) AS lower,
         CASE WHEN i = 49 THEN hi ELSE lo + (i + 1) * ((hi - lo) / 50) END AS upper
  FROM p_r, range(50) t(i)),
p_h AS (
  SELECT bin, lower, upper,
         (SELECT count(*) FROM churn WHERE total_playtime_value >= b.lower AND (total_playtime_value < b.upper OR (b.bin = 49 AND total_playtime_value <= b.upper))) AS rows
  FROM p_b b)
SELECT 'viewing' AS dataset, * FROM v_h
UNION ALL
SELECT 'play' AS dataset, * FROM p_h
