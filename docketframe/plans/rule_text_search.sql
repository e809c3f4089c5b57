-- Passages of current sections that hold 'monitoring' and 'frequency', counting the heading's words too.
WITH cur AS (
  SELECT *, regexp_replace(section_no, '[§\s]', '', 'g') AS section
  FROM rule_sections
  QUALIFY row_number() OVER (PARTITION BY docket_id, section ORDER BY revision DESC, published_at DESC, section_id) = 1
), parts AS (
  SELECT section_id, docket_id, section, heading, unnest(string_split(body, chr(10) || chr(10))) AS text,
         generate_subscripts(string_split(body, chr(10) || chr(10)), 1) AS n
  FROM cur
), passages AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY section_id ORDER BY n) AS INTEGER) AS para_no,
         list_transform(regexp_extract_all(text, '[A-Za-z0-9]+'), lambda w: lower(w)) AS words,
         list_transform(regexp_extract_all(heading, '[A-Za-z0-9]+'), lambda w: lower(w)) AS head
  FROM parts WHERE length(text) > 0
)
SELECT section_id, para_no, docket_id, section, heading,
       CASE WHEN regexp_matches(text, '^\([A-Za-z]\)') THEN substr(text, 1, 3) END AS label, text,
       len(list_filter(words, lambda w: w IN ('monitoring', 'frequency'))) AS hits
FROM passages
WHERE list_has_all(list_concat(words, head), ['monitoring', 'frequency']) AND list_has_any(words, ['monitoring', 'frequency'])
