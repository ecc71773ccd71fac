-- uses: successful_calls
WITH stored AS (
    SELECT input_sha256,
           nullif(regexp_extract(lower(reply ->> '$.choices[0].message.content'),
                                 '^[[:space:]]*(low|medium|high|critical)[[:space:]]*$', 1), '') AS replied
    FROM successful_calls
    WHERE endpoint = 'priority'
    QUALIFY call_id = max(call_id) OVER (PARTITION BY input_sha256)
),
sums AS (
    SELECT ticket_id, label, sum(weight) AS total
    FROM (SELECT ticket_id, regexp_extract_all(lower(description), '[\p{L}\p{N}]+') AS tokens FROM support_tickets)
    JOIN term_rules ON rule_set = 'priority' AND list_contains(tokens, lower(term))
    GROUP BY ALL
),
decided AS (
    SELECT ticket_id, replied, coalesce(ruled, 'low') AS ruled,
           CASE WHEN input_sha256 IS NOT NULL THEN 'stored' WHEN description IS NOT NULL THEN 'rules' END AS origin
    FROM support_tickets
    LEFT JOIN stored ON input_sha256 = sha256(description)
    LEFT JOIN (SELECT ticket_id, first(label ORDER BY total DESC, label) AS ruled FROM sums GROUP BY ticket_id)
        USING (ticket_id)
)
SELECT ticket_id, CASE origin WHEN 'stored' THEN replied WHEN 'rules' THEN ruled END AS ai_priority, origin,
       CASE WHEN origin IS NULL THEN 'no_input' WHEN ai_priority IS NULL THEN 'invalid_reply' END AS error
FROM decided
