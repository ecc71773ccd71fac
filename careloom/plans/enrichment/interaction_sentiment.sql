-- uses: message_tokens
WITH counts AS (
    SELECT interaction_id, count_if(label = 'positive') AS positive, count_if(label = 'negative') AS negative
    FROM (SELECT interaction_id, unnest(tokens) AS token FROM message_tokens)
    JOIN (SELECT DISTINCT lower(term) AS token, label FROM term_rules WHERE rule_set = 'sentiment') USING (token)
    GROUP BY interaction_id
)
SELECT interaction_id,
       CASE WHEN positive > 0 AND negative > 0 THEN 'mixed' WHEN positive > 0 THEN 'positive'
            WHEN negative > 0 THEN 'negative' WHEN tokens IS NOT NULL THEN 'neutral' END AS sentiment,
       if(tokens IS NULL, NULL, coalesce(positive, 0))::INT AS n_positive,
       if(tokens IS NULL, NULL, coalesce(negative, 0))::INT AS n_negative
FROM message_tokens LEFT JOIN counts USING (interaction_id)
