-- One row per attachment URL: its latest fetch (ties: largest file_id) and the number of fetches.
SELECT file_url, file_id, comment_id, content_type, byte_size, page_count, text, fetched_at, fetches
FROM (
  SELECT *,
         row_number() OVER (PARTITION BY file_url ORDER BY fetched_at DESC, file_id DESC) AS rn,
         CAST(count(*) OVER (PARTITION BY file_url) AS BIGINT) AS fetches
  FROM attachment_files
)
WHERE rn = 1
