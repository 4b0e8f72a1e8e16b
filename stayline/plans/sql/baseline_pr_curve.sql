WITH scored AS (
  SELECT event_id, user_id, item_id, item_title, episode_number, completed_fraction, engagement_level,
         label_next_episode AS y_true, p_continue AS y_proba, CAST(p_continue >= 0.5 AS BIGINT) AS y_pred
  FROM watch_events WHERE p_continue IS NOT NULL),
s AS (SELECT y_proba, count(*) FILTER (WHERE y_true = 1) AS pos, count(*) FILTER (WHERE y_true = 0) AS neg FROM scored GROUP BY y_proba),
d AS (SELECT *, sum(pos) OVER (ORDER BY y_proba DESC) AS cum_pos, sum(neg) OVER (ORDER BY y_proba DESC) AS cum_neg,
             row_number() OVER (ORDER BY y_proba DESC) AS idx FROM s)
SELECT y_proba AS threshold, cum_pos::DOUBLE / (cum_pos + cum_neg) AS precision,
       CASE WHEN (SELECT sum(pos) FROM s) = 0 THEN 0.0 ELSE cum_pos::DOUBLE / (SELECT sum(pos) FROM s) END AS recall
FROM d
