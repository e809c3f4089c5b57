-- Comments received after their docket's comment period closed.
WITH r AS (
  SELECT c.id, c.docket_id,
         CASE WHEN regexp_full_match(c.dates.received, '(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [1-9][0-9]?, [0-9]{4}')
              THEN CAST(try_strptime(c.dates.received, '%b %d, %Y') AS DATE) END AS received_day,
         CAST(timezone('UTC', d.comment_close) AS DATE) AS close_day
  FROM comments c JOIN dockets d ON d.docket_id = c.docket_id
)
SELECT id, docket_id, received_day, close_day, CAST(received_day - close_day AS INTEGER) AS days_late
FROM r WHERE received_day > close_day
