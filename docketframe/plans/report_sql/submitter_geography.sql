-- Comment counts by submitter country and state per docket, with the docket share.
SELECT docket_id, country, state, comments,
       comments / sum(comments) OVER (PARTITION BY docket_id) AS share
FROM (SELECT docket_id, submitter.address.country AS country, submitter.address.state AS state,
             CAST(count(*) AS BIGINT) AS comments
      FROM comments GROUP BY ALL)
