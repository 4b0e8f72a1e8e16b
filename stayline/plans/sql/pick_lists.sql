SELECT DISTINCT 'episode' AS list_name, item_id, episode_number AS choice
FROM watch_events WHERE episode_number IS NOT NULL
UNION ALL
SELECT DISTINCT 'player', CAST(NULL AS BIGINT), user_id
FROM play_records WHERE behavior = 'play' AND user_id IS NOT NULL AND game_name <> ''
ORDER BY list_name, item_id, choice
