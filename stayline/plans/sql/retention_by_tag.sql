WITH t AS (SELECT DISTINCT entry_id AS item_id, unnest(tags) AS tag FROM show_entries)
SELECT tag, count(*) AS events, count(DISTINCT item_id) AS items, count(DISTINCT user_id) AS viewers,
       avg(label_next_episode) AS continuation_rate
FROM watch_events JOIN t USING (item_id) WHERE tag IS NOT NULL GROUP BY tag
