-- Per listed docket: comments, anonymous, with an organization, with attachments, attachment count.
SELECT d.docket_id, d.agency_code,
       CAST(count(c.id) AS BIGINT) AS comments,
       CAST(count(c.id) FILTER (WHERE c.submitter.name IS NULL) AS BIGINT) AS anonymous,
       CAST(count(c.id) FILTER (WHERE c.submitter.organization IS NOT NULL) AS BIGINT) AS organizations,
       CAST(count(c.id) FILTER (WHERE len(c.attachments) > 0) AS BIGINT) AS with_attachments,
       CAST(coalesce(sum(len(c.attachments)), 0) AS BIGINT) AS attachments
FROM dockets d LEFT JOIN comments c ON c.docket_id = d.docket_id
GROUP BY d.docket_id, d.agency_code
