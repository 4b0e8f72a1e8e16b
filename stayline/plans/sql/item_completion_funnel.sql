WITH catalog AS (
  SELECT entry_id AS item_id,
         CASE WHEN regexp_matches(trim(episodes), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$')
              THEN TRY_CAST(trunc(TRY_CAST(trim(episodes) AS DOUBLE)) AS BIGINT) END AS episodes
  FROM show_entries),
viewer AS (
  SELECT item_id, user_id, max(episode_number) AS deepest FROM watch_events
  WHERE user_id IS NOT NULL AND episode_number IS NOT NULL GROUP BY ALL)
SELECT item_id, CAST(quarter AS INTEGER) AS quarter, episodes,
       count(*) AS viewers_started,
       count(*) FILTER (deepest >= quarter * episodes / 4.0) AS viewers_reached,
       count(*) FILTER (deepest >= quarter * episodes / 4.0) / count(*) AS share
FROM viewer JOIN catalog USING (item_id), range(1, 5) AS q(quarter)
WHERE episodes > 0
GROUP BY ALL
