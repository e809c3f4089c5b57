-- Latest revision of every rule section (ties: latest published_at, then smallest section_id).
SELECT docket_id, section, section_id, revision, heading, body, parent
FROM (
  SELECT *,
         regexp_replace(section_no, '[§\s]', '', 'g') AS section,
         regexp_replace(parent_no, '\s', '', 'g') AS parent,
         row_number() OVER (
           PARTITION BY docket_id, regexp_replace(section_no, '[§\s]', '', 'g')
           ORDER BY revision DESC, published_at DESC, section_id
         ) AS rn
  FROM rule_sections
)
WHERE rn = 1
