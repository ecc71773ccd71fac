SELECT interaction_id, sha256(prompt) AS prompt_sha256,
       CASE WHEN length(prompt) <= 2000 THEN right(prompt, 40) END AS response,
       CASE WHEN prompt IS NULL THEN 'no_input' WHEN length(prompt) > 2000 THEN 'too_long' END AS error
FROM (SELECT DISTINCT interaction_id, 'Summarize: ' || issue_description AS prompt FROM cust_service_data)
