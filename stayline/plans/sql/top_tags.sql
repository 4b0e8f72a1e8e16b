WITH t AS (
  SELECT entry_id, unnest(tags) AS tag, unnest(range(len(tags))) AS pos FROM show_entries WHERE tags IS NOT NULL),
c AS (
  SELECT tag, count(*) AS occurrences, min(entry_id) AS first_entry FROM t WHERE tag IS NOT NULL GROUP BY tag),
f AS (
  SELECT c.tag, c.occurrences, c.first_entry, min(t.pos) AS first_pos
  FROM c JOIN t ON t.tag = c.tag AND t.entry_id = c.first_entry GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, first_entry, first_pos) AS INTEGER) AS rank, tag, occurrences
FROM f ORDER BY occurrences DESC, first_entry, first_pos LIMIT 30
