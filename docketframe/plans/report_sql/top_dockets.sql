-- The ten dockets with the most comments (ties: docket_id), with rule titles.
SELECT CAST(row_number() OVER (ORDER BY n DESC, t.docket_id) AS INTEGER) AS rank, t.docket_id, d.rule_title, n AS comments
FROM (SELECT docket_id, CAST(count(*) AS BIGINT) AS n FROM comments GROUP BY docket_id) t
LEFT JOIN dockets d ON d.docket_id = t.docket_id
ORDER BY n DESC, t.docket_id
LIMIT 10
