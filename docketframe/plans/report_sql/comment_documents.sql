-- Each comment's body followed by the latest readable text of each linked attachment.
WITH atts AS (
  SELECT id, docket_id, content, unnest(attachments).url AS url, generate_subscripts(attachments, 1) AS pos FROM comments
), latest AS (
  SELECT file_url, arg_min(text, (-epoch_us(fetched_at), file_id)) AS text
  FROM attachment_files WHERE text IS NOT NULL GROUP BY file_url
), texts AS (
  SELECT a.id, list(l.text ORDER BY a.pos) AS parts
  FROM atts a JOIN latest l ON l.file_url = a.url WHERE a.url <> '' GROUP BY a.id
)
SELECT c.id, c.docket_id, CAST(coalesce(len(t.parts), 0) AS INTEGER) AS files,
       coalesce(c.content, '') || coalesce(list_reduce(list_transform(t.parts, lambda p: chr(10) || chr(10) || p), lambda x, y: x || y), '') AS full_text
FROM comments c LEFT JOIN texts t ON t.id = c.id
