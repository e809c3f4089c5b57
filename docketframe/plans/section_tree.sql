-- Every current section with its root, depth, ancestor path and descendant count.
WITH RECURSIVE cur AS (
  SELECT docket_id, section, parent FROM (
    SELECT docket_id, regexp_replace(section_no, '[§\s]', '', 'g') AS section,
           regexp_replace(parent_no, '\s', '', 'g') AS parent,
           row_number() OVER (PARTITION BY docket_id, regexp_replace(section_no, '[§\s]', '', 'g')
                              ORDER BY revision DESC, published_at DESC, section_id) AS rn
    FROM rule_sections) WHERE rn = 1
), edge AS (
  SELECT c.docket_id, c.section, p.section AS parent
  FROM cur c JOIN cur p ON p.docket_id = c.docket_id AND p.section = c.parent
), walk AS (
  SELECT docket_id, section, section AS cursor, [section] AS path FROM cur
  UNION ALL
  SELECT w.docket_id, w.section, e.parent, list_prepend(e.parent, w.path)
  FROM walk w JOIN edge e ON e.docket_id = w.docket_id AND e.section = w.cursor
  WHERE NOT list_contains(w.path, e.parent)
), full_path AS (
  SELECT docket_id, section, arg_max(path, len(path)) AS path FROM walk GROUP BY docket_id, section
), below AS (
  SELECT docket_id, unnest(path[1:len(path) - 1]) AS section FROM full_path
)
SELECT f.docket_id, f.section, f.path[1] AS root, CAST(len(f.path) - 1 AS INTEGER) AS depth,
       array_to_string(f.path, ' > ') AS path,
       CAST(coalesce((SELECT count(*) FROM below b WHERE b.docket_id = f.docket_id AND b.section = f.section), 0) AS BIGINT) AS descendants
FROM full_path f
