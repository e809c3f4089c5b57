-- Capture ids delivered more than once, with their copy counts.
SELECT capture_id, any_value(url) AS url, CAST(count(*) AS BIGINT) AS copies
FROM captures
GROUP BY capture_id
HAVING count(*) > 1
