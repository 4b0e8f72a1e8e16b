WITH v AS (
  SELECT TRY_CAST(trim(value) AS DOUBLE) AS x FROM play_records
  WHERE behavior = 'play'
    AND regexp_matches(trim(value), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$')
    AND isfinite(TRY_CAST(trim(value) AS DOUBLE))),
q AS (SELECT quantile_cont(x, [0.5, 0.75, 0.9, 0.95, 0.99]) AS qs FROM v)
SELECT [0.5, 0.75, 0.9, 0.95, 0.99][i]::DOUBLE AS probability, qs[i] AS value
FROM q, range(1, 6) t(i)
