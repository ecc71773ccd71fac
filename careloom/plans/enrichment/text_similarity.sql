WITH token_sets AS (
    SELECT ticket_id,
           list_distinct(regexp_extract_all(lower(description), '[\p{L}\p{N}]+')) AS a,
           list_distinct(regexp_extract_all(lower(resolution), '[\p{L}\p{N}]+')) AS b
    FROM support_tickets
)
SELECT ticket_id, if(a IS NULL OR b IS NULL, NULL, len(list_intersect(a, b)))::INT AS n_shared,
       n_shared / sqrt(greatest(len(a) * len(b), 1)) AS similarity
FROM token_sets
