SELECT CAST(row_number() OVER (ORDER BY records DESC, game_name) AS INTEGER) AS rank, game_name, records
FROM (SELECT game_name, count(*) AS records FROM play_records WHERE game_name IS NOT NULL AND game_name <> '' GROUP BY game_name) g
ORDER BY records DESC, game_name LIMIT 20
