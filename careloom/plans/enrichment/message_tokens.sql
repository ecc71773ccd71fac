-- Each customer message once, with its tokens.
SELECT *, regexp_extract_all(lower(issue_description), '[\p{L}\p{N}]+') AS tokens
FROM (SELECT DISTINCT interaction_id, issue_description FROM cust_service_data)
