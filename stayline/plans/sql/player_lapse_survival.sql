WITH spells AS (
  WITH k AS (
    SELECT DISTINCT session_id, user_id, game_name, started_at,
           CASE WHEN isfinite(hours_played) THEN hours_played ELSE 0 END AS hours
    FROM game_sessions WHERE user_id IS NOT NULL),
  g AS (
    SELECT *, lag(started_at) OVER (PARTITION BY user_id ORDER BY started_at, session_id) AS previous FROM k),
  s AS (
    SELECT *, 1 + sum(CASE WHEN started_at >= previous + INTERVAL 720 HOUR THEN 1 ELSE 0 END)
                    OVER (PARTITION BY user_id ORDER BY started_at, session_id) AS spell
    FROM g)
  SELECT user_id, CAST(spell AS INTEGER) AS spell, min(started_at) AS first_session_at, max(started_at) AS last_session_at,
         count(*) AS sessions, round(sum(hours), 6) AS total_playtime_value,
         max(CASE WHEN started_at >= previous + INTERVAL 720 HOUR THEN date_sub('day', previous, started_at) END)
           AS idle_days_before
  FROM s GROUP BY user_id, spell),
tiers AS (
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
  SELECT user_id, total_playtime_value, churned, tiers.tier_rank, grid.tier FROM tiers JOIN grid USING (tier_rank)),
players AS (
  SELECT user_id, date_sub('day', first_session_at, last_session_at) AS duration_days,
         CASE WHEN user_id IN (SELECT user_id FROM spells WHERE spell = 2)
                   OR last_session_at + INTERVAL 720 HOUR <= (SELECT max(last_session_at) FROM spells)
              THEN 1 ELSE 0 END AS lapsed
  FROM spells WHERE spell = 1),
grouped AS (
  SELECT 'All' AS tier, duration_days, lapsed FROM players
  UNION ALL SELECT tier, duration_days, lapsed FROM players JOIN tiers USING (user_id)),
counts AS (
  SELECT tier, duration_days, sum(lapsed) AS lapsed, count(*) - sum(lapsed) AS censored,
         sum(count(*)) OVER (PARTITION BY tier ORDER BY duration_days DESC) AS at_risk
  FROM grouped GROUP BY tier, duration_days),
curve AS (
  SELECT *, product(1 - lapsed / at_risk) OVER so_far AS survival,
         sum(CASE WHEN at_risk > lapsed THEN lapsed / (at_risk * (at_risk - lapsed)) ELSE 0 END) OVER so_far AS v
  FROM counts WINDOW so_far AS (PARTITION BY tier ORDER BY duration_days))
SELECT tier, duration_days, CAST(at_risk AS BIGINT) AS at_risk, CAST(lapsed AS BIGINT) AS lapsed,
       CAST(censored AS BIGINT) AS censored, survival,
       least(greatest(survival * (1 - 1.96 * sqrt(v)), 0), 1) AS lower,
       least(greatest(survival * (1 + 1.96 * sqrt(v)), 0), 1) AS upper
FROM curve
