WITH catalog AS (
  SELECT entry_id AS item_id, title, type,
         CASE WHEN regexp_matches(trim(episodes), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(trim(episodes) AS DOUBLE))
              THEN CAST(trunc(TRY_CAST(trim(episodes) AS DOUBLE)) AS BIGINT) END AS episodes,
         status, item_season.season AS season, item_season.year AS year, duration.value AS duration_sec,
         score.arithmetic_mean AS score_mean, score.median AS score_median,
         CAST(coalesce(len(tags), 0) AS BIGINT) AS num_tags, CAST(coalesce(len(synonyms), 0) AS BIGINT) AS num_synonyms,
         CAST(coalesce(len(sources), 0) AS BIGINT) AS num_sources
  FROM show_entries)
SELECT * FROM catalog
