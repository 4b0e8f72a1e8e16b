WITH w AS (SELECT item_id, item_title, count(*) AS events FROM watch_events GROUP BY item_id, item_title)
SELECT w.item_id, item_title, events, e.title AS catalog_title,
       (SELECT count(*) FROM show_entries o WHERE o.title = e.title AND o.entry_id <> e.entry_id) AS namesakes,
       CASE WHEN e.entry_id IS NULL THEN 'unknown_item'
            WHEN item_title IS NULL OR e.title IS NULL THEN 'missing'
            WHEN item_title = e.title THEN 'same'
            WHEN trim(lower(item_title)) = trim(lower(e.title)) THEN 'spelling'
            ELSE 'different' END AS status
FROM w LEFT JOIN show_entries e ON e.entry_id = w.item_id
