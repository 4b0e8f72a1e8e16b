WITH v AS (
  SELECT user_id, max(engagement_level) AS e, count(episode_number) AS ep
  FROM watch_events WHERE user_id IS NOT NULL GROUP BY user_id
  HAVING max(engagement_level) IS NOT NULL),
q AS (SELECT quantile_cont(e, [0.25, 0.5, 0.75]) AS edges FROM v),
r AS (
  SELECT v.*, (CASE WHEN e > edges[1] THEN 1 ELSE 0 END) + (CASE WHEN e > edges[2] THEN 1 ELSE 0 END)
              + (CASE WHEN e > edges[3] THEN 1 ELSE 0 END) AS q
  FROM v, q),
g AS (SELECT * FROM (VALUES (0, 'Q1 (low)'), (1, 'Q2'), (2, 'Q3'), (3, 'Q4 (high)')) t(q, quartile))
SELECT g.quartile, count(r.user_id) AS viewers, avg(r.ep) AS mean_episodes,
       quantile_cont(r.ep, 0.5) AS median_episodes, max(r.ep) AS max_episodes
FROM g LEFT JOIN r ON g.q = r.q
GROUP BY g.quartile
