WITH overlapping AS (
    SELECT request_id, label, count(DISTINCT lower(term)) AS n_terms
    FROM support_requests
    JOIN term_rules ON rule_set = 'route'
        AND list_contains(regexp_extract_all(lower(question), '[\p{L}\p{N}]+'), lower(term))
    GROUP BY ALL
)
SELECT request_id, coalesce(label, 'documents') AS specialist, coalesce(n_terms, 0)::INT AS overlap
FROM support_requests LEFT JOIN overlapping USING (request_id)
QUALIFY rank() OVER (PARTITION BY request_id ORDER BY n_terms DESC) = 1
