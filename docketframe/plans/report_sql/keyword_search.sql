-- Comments whose body holds the token 'extension', with hit counts.
SELECT id, docket_id, CAST(len(list_filter(regexp_extract_all(content, '[A-Za-z0-9]+'), lambda t: lower(t) = 'extension')) AS BIGINT) AS hits
FROM comments
WHERE len(list_filter(regexp_extract_all(content, '[A-Za-z0-9]+'), lambda t: lower(t) = 'extension')) > 0
