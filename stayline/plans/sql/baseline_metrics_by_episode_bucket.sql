WITH scored AS (
  SELECT event_id, user_id, item_id, item_title, episode_number, completed_fraction, engagement_level,
         label_next_episode AS y_true, p_continue AS y_proba, CAST(p_continue >= 0.5 AS BIGINT) AS y_pred
  FROM watch_events WHERE p_continue IS NOT NULL),
b AS (SELECT *, CASE WHEN episode_number <= 3 THEN '1-3' WHEN episode_number <= 8 THEN '4-8' ELSE '9+' END AS bucket
      FROM scored WHERE episode_number IS NOT NULL),
s AS (SELECT bucket, y_proba, count(*) FILTER (WHERE y_true = 1) AS pos, count(*) FILTER (WHERE y_true = 0) AS neg FROM b GROUP BY ALL),
w AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY bucket ORDER BY y_proba ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM s),
auc AS (SELECT bucket, CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + 0.5 * neg)) / (sum(pos)::DOUBLE * sum(neg)) END AS roc_auc FROM w GROUP BY bucket)
SELECT bucket, count(*) AS n_rows, avg(CASE WHEN y_pred = y_true THEN 1.0 ELSE 0.0 END) AS accuracy, any_value(auc.roc_auc) AS roc_auc
FROM b JOIN auc USING (bucket) GROUP BY bucket
