SELECT 'type' AS field, type AS value, count(*) AS items FROM show_entries GROUP BY type
UNION ALL
SELECT 'status' AS field, status AS value, count(*) AS items FROM show_entries GROUP BY status
