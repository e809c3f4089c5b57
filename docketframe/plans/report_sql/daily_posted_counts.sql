-- Comments per docket and posted day, with the running total over non-null days.
WITH days AS (
  SELECT docket_id,
         CASE WHEN regexp_full_match(dates.posted, '(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [1-9][0-9]?, [0-9]{4}')
              THEN CAST(try_strptime(dates.posted, '%b %d, %Y') AS DATE) END AS posted_day
  FROM comments
), daily AS (
  SELECT docket_id, posted_day, CAST(count(*) AS BIGINT) AS comments FROM days GROUP BY ALL
)
SELECT docket_id, posted_day, comments,
       CAST(CASE WHEN posted_day IS NULL THEN comments
            ELSE sum(comments) OVER (PARTITION BY docket_id, posted_day IS NULL ORDER BY posted_day) END AS BIGINT) AS cumulative
FROM daily
