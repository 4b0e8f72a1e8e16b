SELECT CAST(row_number() OVER (ORDER BY views DESC, item_id, item_title) AS INTEGER) AS rank,
       item_id, item_title, views
FROM (SELECT item_id, item_title, count(user_id) AS views
      FROM watch_events WHERE item_title IS NOT NULL GROUP BY item_id, item_title) p
ORDER BY views DESC, item_id, item_title
LIMIT 5
