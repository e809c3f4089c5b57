-- Per docket, the five organizations with the most comments (ties: code-point order).
SELECT docket_id, rank, organization, comments FROM (
  SELECT docket_id, organization, comments,
         CAST(row_number() OVER (PARTITION BY docket_id ORDER BY comments DESC, organization COLLATE "binary") AS INTEGER) AS rank
  FROM (SELECT docket_id, submitter.organization AS organization, CAST(count(*) AS BIGINT) AS comments
        FROM comments WHERE submitter.organization IS NOT NULL GROUP BY ALL)
) WHERE rank <= 5
