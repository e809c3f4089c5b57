-- Comments whose bodies share one token sequence (case, punctuation and spacing ignored).
WITH keyed AS (
  SELECT id, docket_id,
         array_to_string(list_transform(regexp_extract_all(content, '[A-Za-z0-9]+'), lambda t: lower(t)), ' ') AS key
  FROM comments WHERE content IS NOT NULL
), groups AS (
  SELECT key, min(id) AS group_id, CAST(count(*) AS BIGINT) AS group_size, CAST(count(DISTINCT docket_id) AS BIGINT) AS dockets
  FROM keyed WHERE key <> '' GROUP BY key HAVING count(*) >= 2
)
SELECT k.id, g.group_id, g.group_size, g.dockets FROM keyed k JOIN groups g ON g.key = k.key
