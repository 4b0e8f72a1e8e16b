WITH scored AS (
  SELECT event_id, user_id, item_id, item_title, episode_number, completed_fraction, engagement_level,
         label_next_episode AS y_true, p_continue AS y_proba, CAST(p_continue >= 0.5 AS BIGINT) AS y_pred
  FROM watch_events WHERE p_continue IS NOT NULL),
c AS (
  SELECT count(*) AS n, count(*) FILTER (WHERE y_true = 1 AND y_pred = 1) AS tp,
         count(*) FILTER (WHERE y_true = 0 AND y_pred = 1) AS fp,
         count(*) FILTER (WHERE y_true = 1 AND y_pred = 0) AS fn,
         count(*) FILTER (WHERE y_true = 0 AND y_pred = 0) AS tn
  FROM scored)
SELECT 0::BIGINT AS y_true, 0::BIGINT AS y_pred, tn AS rows FROM c
UNION ALL SELECT 0, 1, fp FROM c
UNION ALL SELECT 1, 0, fn FROM c
UNION ALL SELECT 1, 1, tp FROM c
