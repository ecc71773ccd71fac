-- uses: entity_patterns
WITH steps AS (
    SELECT interaction_id, pattern, issue_description AS original,
           regexp_replace(original, pattern[1], '[MASKED]', 'g') AS after_email,
           regexp_replace(after_email, pattern[2], '\1[MASKED]', 'g') AS after_imei,
           regexp_replace(after_imei, pattern[3], '[MASKED]', 'g') AS after_card,
           regexp_replace(after_card, pattern[4], '[MASKED]', 'g') AS after_phone,
           regexp_replace(after_phone, pattern[5], '[MASKED]', 'g') AS after_ip
    FROM (SELECT DISTINCT interaction_id, issue_description, (FROM entity_patterns) AS pattern FROM cust_service_data)
)
SELECT interaction_id, regexp_replace(after_ip, pattern[6], '[MASKED]', 'g') AS masked,
       len(regexp_extract_all(original, pattern[1]))::INT AS n_email,
       len(regexp_extract_all(after_email, pattern[2]))::INT AS n_imei,
       len(regexp_extract_all(after_imei, pattern[3]))::INT AS n_card,
       len(regexp_extract_all(after_card, pattern[4]))::INT AS n_phone,
       len(regexp_extract_all(after_phone, pattern[5]))::INT AS n_ip,
       len(regexp_extract_all(after_ip, pattern[6]))::INT AS n_account
FROM steps
