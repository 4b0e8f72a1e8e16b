WITH scored AS (
  SELECT event_id, user_id, item_id, item_title, episode_number, completed_fraction, engagement_level,
         label_next_episode AS y_true, p_continue AS y_proba, CAST(p_continue >= 0.5 AS BIGINT) AS y_pred
  FROM watch_events WHERE p_continue IS NOT NULL),
s AS (SELECT y_proba, count(*) FILTER (WHERE y_true = 1) AS pos, count(*) FILTER (WHERE y_true = 0) AS neg FROM scored GROUP BY y_proba),
d AS (SELECT *, sum(pos) OVER (ORDER BY y_proba DESC) AS cum_pos, sum(neg) OVER (ORDER BY y_proba DESC) AS cum_neg,
             row_number() OVER (ORDER BY y_proba DESC) AS idx FROM s),
k AS (
  SELECT d.* FROM d LEFT JOIN d nx ON nx.idx = d.idx + 1
  WHERE d.idx = 1 OR d.idx = (SELECT max(idx) FROM d) OR NOT (d.pos = nx.pos AND d.neg = nx.neg))
SELECT 0 AS point, NULL::DOUBLE AS threshold, 0.0 AS fpr, 0.0 AS tpr
UNION ALL
SELECT CAST(row_number() OVER (ORDER BY y_proba DESC) AS INTEGER), y_proba,
       cum_neg::DOUBLE / (SELECT sum(neg) FROM s), cum_pos::DOUBLE / (SELECT sum(pos) FROM s)
FROM k
