WITH per AS (
  SELECT item_id, count(user_id) AS views, count(DISTINCT user_id) AS viewers,
         max(episode_number) AS max_episode, avg(label_next_episode) AS continuation_rate,
         avg(completed_fraction) AS mean_completed_fraction
  FROM watch_events GROUP BY item_id),
top AS (
  SELECT *, row_number() OVER (ORDER BY views DESC, item_id) AS rnk FROM per QUALIFY rnk <= 10),
tt AS (
  SELECT item_id, item_title, count(*) AS n FROM watch_events WHERE item_title IS NOT NULL
  GROUP BY item_id, item_title),
best AS (
  SELECT item_id, item_title FROM tt
  QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY n DESC, item_title) = 1)
SELECT CAST(rnk AS INTEGER) AS rank, top.item_id, best.item_title, views, viewers, max_episode,
       continuation_rate, mean_completed_fraction
FROM top LEFT JOIN best USING (item_id)
