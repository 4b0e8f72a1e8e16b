SELECT item_id, count(*) AS item_num_watch_events, count(DISTINCT user_id) AS item_num_users,
       avg(p_continue) AS item_mean_p_continue
FROM watch_events
GROUP BY item_id
