WITH scored AS (
  SELECT event_id, user_id, item_id, item_title, episode_number, completed_fraction, engagement_level,
         label_next_episode AS y_true, p_continue AS y_proba, CAST(p_continue >= 0.5 AS BIGINT) AS y_pred
  FROM watch_events WHERE p_continue IS NOT NULL),
r AS (
  SELECT CASE WHEN min(y_proba) = max(y_proba) THEN min(y_proba) - CASE WHEN min(y_proba) = 0 THEN 0.001 ELSE abs(min(y_proba)) * 0.001 END ELSE min(y_proba) END AS lo,
         CASE WHEN min(y_proba) = max(y_proba) THEN max(y_proba) + CASE WHEN min(y_proba) = 0 THEN 0.001 ELSE abs(min(y_proba)) * 0.001 END ELSE max(y_proba) END AS hi
  FROM scored),
b AS (
  SELECT CAST(i AS INTEGER) AS bin,
         CASE WHEN i = 0 THEN lo - (hi - lo) * 0.001 ELSE lo + i * ((hi - lo) / 20) END AS lower,
         CASE WHEN i = 19 THEN hi ELSE lo + (i + 1) * ((hi - lo) / 20) END AS upper
  FROM r, range(20) t(i))
SELECT bin, lower, upper, (SELECT count(*) FROM scored WHERE y_proba > b.lower AND y_proba <= b.upper) AS rows FROM b
