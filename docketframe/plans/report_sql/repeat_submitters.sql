-- Submitters (normalised name, ZIP prefix) who commented on two or more dockets.
WITH keyed AS (
  SELECT docket_id,
         regexp_replace(
           regexp_replace(lower(submitter.name),
             '^[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'),
           '[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g') AS name_key,
         substr(submitter.address.zip, 1, 5) AS zip5
  FROM comments WHERE submitter.name IS NOT NULL
)
SELECT name_key, zip5, CAST(count(DISTINCT docket_id) AS BIGINT) AS dockets, CAST(count(*) AS BIGINT) AS comments
FROM keyed GROUP BY name_key, zip5 HAVING count(DISTINCT docket_id) >= 2
