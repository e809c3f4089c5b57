-- Per docket: attachments, linked, fetched as files, and fetched with readable text.
WITH atts AS (
  SELECT docket_id, unnest(attachments).url AS url FROM comments
), files AS (
  SELECT file_url, bool_or(text IS NOT NULL AND trim(text, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> '') AS readable
  FROM attachment_files WHERE content_type IS NOT NULL GROUP BY file_url
)
SELECT c.docket_id,
       CAST(count(a.url) AS BIGINT) AS attachments,
       CAST(count(a.url) FILTER (WHERE a.url <> '') AS BIGINT) AS linked,
       CAST(count(a.url) FILTER (WHERE a.url <> '' AND f.file_url IS NOT NULL) AS BIGINT) AS fetched,
       CAST(count(a.url) FILTER (WHERE a.url <> '' AND f.readable) AS BIGINT) AS with_text
FROM (SELECT DISTINCT docket_id FROM comments) c
LEFT JOIN atts a ON a.docket_id = c.docket_id
LEFT JOIN files f ON f.file_url = a.url
GROUP BY c.docket_id
