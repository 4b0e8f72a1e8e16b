SELECT 1 AS position, 'user_id' AS column_name, 'bigint' AS data_type, count(user_id) AS non_null, count(*) AS rows FROM play_records
UNION ALL
SELECT 2 AS position, 'game_name' AS column_name, 'string' AS data_type, count(game_name) AS non_null, count(*) AS rows FROM play_records
UNION ALL
SELECT 3 AS position, 'behavior' AS column_name, 'string' AS data_type, count(behavior) AS non_null, count(*) AS rows FROM play_records
UNION ALL
SELECT 4 AS position, 'value' AS column_name, 'string' AS data_type, count(value) AS non_null, count(*) AS rows FROM play_records
UNION ALL
SELECT 5 AS position, 'extra' AS column_name, 'string' AS data_type, count(extra) AS non_null, count(*) AS rows FROM play_records
