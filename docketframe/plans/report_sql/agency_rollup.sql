-- Comments per agency, directly and including sub-agencies at any depth.
WITH RECURSIVE direct AS (
  SELECT a.agency_code, CAST(count(c.id) AS BIGINT) AS direct
  FROM agencies a LEFT JOIN dockets d ON d.agency_code = a.agency_code LEFT JOIN comments c ON c.docket_id = d.docket_id
  GROUP BY a.agency_code
), up AS (
  SELECT agency_code AS agency, agency_code AS ancestor, 0 AS steps, [agency_code] AS seen FROM agencies
  UNION ALL
  SELECT up.agency, a.parent_code, up.steps + 1, list_append(up.seen, a.parent_code)
  FROM up JOIN agencies a ON a.agency_code = up.ancestor
  WHERE a.parent_code IS NOT NULL AND NOT list_contains(up.seen, a.parent_code)
    AND a.parent_code IN (SELECT agency_code FROM agencies)
)
SELECT a.agency_code, a.department,
       CAST((SELECT max(steps) FROM up WHERE up.agency = a.agency_code) AS INTEGER) AS depth,
       d.direct,
       CAST((SELECT sum(dd.direct) FROM up JOIN direct dd ON dd.agency_code = up.agency WHERE up.ancestor = a.agency_code) AS BIGINT) AS total
FROM agencies a JOIN direct d ON d.agency_code = a.agency_code
