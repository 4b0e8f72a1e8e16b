SELECT release_id, list_sort(json_keys(envelope)) AS root_keys,
       json_extract_string(envelope, '$.lastUpdate') AS last_update,
       TRY_CAST(json_extract(envelope, '$.scoreRange.minInclusive') AS DOUBLE) AS score_min,
       TRY_CAST(json_extract(envelope, '$.scoreRange.maxInclusive') AS DOUBLE) AS score_max
FROM catalog_releases
