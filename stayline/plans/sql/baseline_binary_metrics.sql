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
SELECT n AS n_rows, (CASE WHEN (n) = 0 THEN 0.0 ELSE (tp + tn)::DOUBLE / (n) END) AS accuracy, (CASE WHEN (tp + fp) = 0 THEN 0.0 ELSE (tp)::DOUBLE / (tp + fp) END) AS precision,
       (CASE WHEN (tp + fn) = 0 THEN 0.0 ELSE (tp)::DOUBLE / (tp + fn) END) AS recall, (CASE WHEN (2 * tp + fp + fn) = 0 THEN 0.0 ELSE (2 * tp)::DOUBLE / (2 * tp + fp + fn) END) AS f1
FROM c
