-- Per cited known section: distinct citing comments, citations, and the current heading.
WITH found AS (
  SELECT id, docket_id,
         unnest(regexp_extract_all(content, '(?:§ *|CFR |Section )([0-9]+\.[0-9]+)(?:\(([a-z])\))?', 1)) AS section
  FROM comments
), current_ AS (
  SELECT docket_id, section, heading FROM (
    SELECT docket_id, heading, regexp_replace(section_no, '[§\s]', '', 'g') AS section,
           row_number() OVER (PARTITION BY docket_id, regexp_replace(section_no, '[§\s]', '', 'g')
                              ORDER BY revision DESC, published_at DESC, section_id) AS rn
    FROM rule_sections) WHERE rn = 1
)
SELECT f.docket_id, f.section, c.heading, CAST(count(DISTINCT f.id) AS BIGINT) AS comments, CAST(count(*) AS BIGINT) AS citations
FROM found f JOIN current_ c ON c.docket_id = f.docket_id AND c.section = f.section
GROUP BY f.docket_id, f.section, c.heading
