WITH scored AS (
  SELECT event_id, user_id, item_id, item_title, episode_number, completed_fraction, engagement_level,
         label_next_episode AS y_true, p_continue AS y_proba, CAST(p_continue >= 0.5 AS BIGINT) AS y_pred
  FROM watch_events WHERE p_continue IS NOT NULL),
s AS (SELECT y_proba, count(*) FILTER (WHERE y_true = 1) AS pos, count(*) FILTER (WHERE y_true = 0) AS neg FROM scored GROUP BY y_proba),
b AS (SELECT *, coalesce(sum(neg) OVER (ORDER BY y_proba ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM s)
SELECT CAST(sum(pos) AS BIGINT) AS positives, CAST(sum(neg) AS BIGINT) AS negatives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + 0.5 * neg)) / (sum(pos)::DOUBLE * sum(neg)) END AS roc_auc
FROM b
