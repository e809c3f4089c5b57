-- Labelled paragraphs added, removed or changed between a section's first and latest revision.
WITH numbered AS (
  SELECT *, regexp_replace(section_no, '[§\s]', '', 'g') AS section FROM rule_sections
), ends AS (
  SELECT docket_id, section,
         arg_min(body, (revision, -epoch_us(published_at), section_id)) AS first_body,
         arg_min(body, (-revision, -epoch_us(published_at), section_id)) AS last_body
  FROM numbered GROUP BY docket_id, section HAVING count(DISTINCT revision) > 1
), paras AS (
  SELECT docket_id, section, side, p.text, p.n FROM (
    SELECT docket_id, section, 'first' AS side, first_body AS body FROM ends
    UNION ALL SELECT docket_id, section, 'last', last_body FROM ends),
  LATERAL (SELECT unnest(string_split(body, chr(10) || chr(10))) AS text,
                  generate_subscripts(string_split(body, chr(10) || chr(10)), 1) AS n) p
), labelled AS (
  SELECT docket_id, section, side, regexp_extract(text, '^\([^)]*\)', 0) AS label, arg_min(text, n) AS text
  FROM paras WHERE regexp_extract(text, '^\([^)]*\)', 0) <> ''
  GROUP BY docket_id, section, side, regexp_extract(text, '^\([^)]*\)', 0)
)
SELECT coalesce(f.docket_id, l.docket_id) AS docket_id, coalesce(f.section, l.section) AS section,
       coalesce(f.label, l.label) AS label,
       CASE WHEN f.text IS NULL THEN 'added' WHEN l.text IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM (SELECT * FROM labelled WHERE side = 'first') f
FULL OUTER JOIN (SELECT * FROM labelled WHERE side = 'last') l
  ON f.docket_id = l.docket_id AND f.section = l.section AND f.label = l.label
WHERE f.text IS NULL OR l.text IS NULL OR f.text <> l.text
