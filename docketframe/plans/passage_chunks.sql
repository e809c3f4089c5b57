-- Current sections split at blank lines into non-empty passages, numbered in order.
WITH cur AS (
  SELECT * FROM (
    SELECT *, regexp_replace(section_no, '[§\s]', '', 'g') AS section,
           row_number() OVER (PARTITION BY docket_id, regexp_replace(section_no, '[§\s]', '', 'g')
                              ORDER BY revision DESC, published_at DESC, section_id) AS rn
    FROM rule_sections) WHERE rn = 1
), parts AS (
  SELECT section_id, docket_id, section, unnest(string_split(body, chr(10) || chr(10))) AS text,
         generate_subscripts(string_split(body, chr(10) || chr(10)), 1) AS n
  FROM cur
)
SELECT section_id, docket_id, section,
       CAST(row_number() OVER (PARTITION BY section_id ORDER BY n) AS INTEGER) AS para_no,
       CASE WHEN regexp_matches(text, '^\([A-Za-z]\)') THEN substr(text, 1, 3) END AS label,
       text,
       CAST(len(list_filter(regexp_split_to_array(text, '\s+'), lambda w: w <> '')) AS INTEGER) AS words
FROM parts
WHERE length(text) > 0
