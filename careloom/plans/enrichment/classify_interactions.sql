-- uses: message_tokens
WITH sums AS (
    SELECT interaction_id, label, sum(weight)::BIGINT AS score
    FROM message_tokens JOIN term_rules ON rule_set = 'category' AND list_contains(tokens, lower(term))
    GROUP BY ALL
)
SELECT interaction_id, label, score
FROM message_tokens LEFT JOIN sums USING (interaction_id)
QUALIFY row_number() OVER (PARTITION BY interaction_id ORDER BY score DESC, label) = 1
