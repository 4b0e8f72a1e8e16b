WITH v AS (
  SELECT CAST(count(episode_number) AS DOUBLE) AS x
  FROM watch_events WHERE user_id IS NOT NULL GROUP BY user_id),
r AS (
  SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
         CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
  FROM v),
b AS (
  SELECT CAST(i AS INTEGER) AS bin, lo + i * ((hi - lo) / 30) AS lower,
         CASE WHEN i = 29 THEN hi ELSE lo + (i + 1) * ((hi - lo) / 30) END AS upper
  FROM r, range(30) t(i))
SELECT bin, lower, upper,
       (SELECT count(*) FROM v WHERE x >= b.lower AND (x < b.upper OR (b.bin = 29 AND x <= b.upper))) AS viewers
FROM b
