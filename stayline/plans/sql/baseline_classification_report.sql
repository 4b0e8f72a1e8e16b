WITH scored AS (
  SELECT event_id, user_id, item_id, item_title, episode_number, completed_fraction, engagement_level,
         label_next_episode AS y_true, p_continue AS y_proba, CAST(p_continue >= 0.5 AS BIGINT) AS y_pred
  FROM watch_events WHERE p_continue IS NOT NULL),
c AS (
  SELECT count(*) AS n, count(*) FILTER (WHERE y_true = 1 AND y_pred = 1) AS tp,
         count(*) FILTER (WHERE y_true = 0 AND y_pred = 1) AS fp,
         count(*) FILTER (WHERE y_true = 1 AND y_pred = 0) AS fn,
         count(*) FILTER (WHERE y_true = 0 AND y_pred = 0) AS tn
  FROM scored),
m AS (
  SELECT *, (CASE WHEN (tp + fp) = 0 THEN 0.0 ELSE (tp)::DOUBLE / (tp + fp) END) AS p1, (CASE WHEN (tp + fn) = 0 THEN 0.0 ELSE (tp)::DOUBLE / (tp + fn) END) AS r1, (CASE WHEN (tn + fn) = 0 THEN 0.0 ELSE (tn)::DOUBLE / (tn + fn) END) AS p0, (CASE WHEN (tn + fp) = 0 THEN 0.0 ELSE (tn)::DOUBLE / (tn + fp) END) AS r0,
         (CASE WHEN (2 * tp + fp + fn) = 0 THEN 0.0 ELSE (2 * tp)::DOUBLE / (2 * tp + fp + fn) END) AS f1_1, (CASE WHEN (2 * tn + fn + fp) = 0 THEN 0.0 ELSE (2 * tn)::DOUBLE / (2 * tn + fn + fp) END) AS f1_0,
         tp + fn AS s1, tn + fp AS s0, (CASE WHEN (n) = 0 THEN 0.0 ELSE (tp + tn)::DOUBLE / (n) END) AS acc
  FROM c)
SELECT '0' AS label, p0 AS precision, r0 AS recall, f1_0 AS f1, s0 AS support FROM m
UNION ALL SELECT '1', p1, r1, f1_1, s1 FROM m
UNION ALL SELECT 'accuracy', NULL, NULL, acc, n FROM m
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, n FROM m
UNION ALL SELECT 'weighted avg', (CASE WHEN (n) = 0 THEN 0.0 ELSE (p0 * s0 + p1 * s1)::DOUBLE / (n) END), (CASE WHEN (n) = 0 THEN 0.0 ELSE (r0 * s0 + r1 * s1)::DOUBLE / (n) END), (CASE WHEN (n) = 0 THEN 0.0 ELSE (f1_0 * s0 + f1_1 * s1)::DOUBLE / (n) END), n FROM m
