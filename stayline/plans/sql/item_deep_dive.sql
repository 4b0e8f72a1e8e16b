WITH busiest AS (
  SELECT item_id FROM watch_events GROUP BY item_id ORDER BY count(*) DESC, item_id LIMIT 1),
r AS (SELECT * FROM watch_events WHERE item_id = (SELECT item_id FROM busiest)),
pe AS (
  SELECT episode_number, count(*) AS events, avg(label_next_episode) AS continuation_rate,
         count(DISTINCT user_id) AS viewers_reaching
  FROM r WHERE episode_number IS NOT NULL GROUP BY episode_number),
st AS (
  SELECT max_episode AS episode_number, count(*) AS viewers_stopping
  FROM (SELECT user_id, max(episode_number) AS max_episode FROM r WHERE user_id IS NOT NULL GROUP BY user_id) d
  WHERE max_episode IS NOT NULL GROUP BY max_episode)
SELECT pe.episode_number, events, continuation_rate, viewers_reaching,
       coalesce(st.viewers_stopping, 0) AS viewers_stopping
FROM pe LEFT JOIN st USING (episode_number)
