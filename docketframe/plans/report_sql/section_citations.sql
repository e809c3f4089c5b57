-- Rule-section citations in comment bodies, numbered per comment, resolved against the docket's sections.
WITH found AS (
  SELECT id, docket_id,
         regexp_extract_all(content, '(?:§ *|CFR |Section )([0-9]+\.[0-9]+)(?:\(([a-z])\))?', 1) AS s,
         regexp_extract_all(content, '(?:§ *|CFR |Section )([0-9]+\.[0-9]+)(?:\(([a-z])\))?', 2) AS p
  FROM comments
), rows_ AS (
  SELECT id, docket_id, s[i] AS section, nullif(p[i], '') AS paragraph, CAST(i AS INTEGER) AS pos
  FROM (SELECT *, unnest(range(1, len(s) + 1)) AS i FROM found)
), known AS (
  SELECT DISTINCT docket_id, regexp_replace(section_no, '[§\s]', '', 'g') AS section FROM rule_sections
)
SELECT r.id, r.pos, r.docket_id, r.section, r.paragraph, k.section IS NOT NULL AS known
FROM rows_ r LEFT JOIN known k ON k.docket_id = r.docket_id AND k.section = r.section
