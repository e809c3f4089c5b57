-- Per docket, comments per consensus tag, and untagged comments.
SELECT c.docket_id, coalesce(t.tag, 'untagged') AS tag, CAST(count(*) AS BIGINT) AS comments
FROM comments c LEFT JOIN tag_consensus t ON t.comment_id = c.id
GROUP BY ALL
