WITH words AS (
    SELECT ticket_id, resolution IS NULL AS is_open, len(tokens) AS n_tokens, unnest(tokens) AS token
    FROM (SELECT *, list_distinct(regexp_extract_all(lower(description), '[\p{L}\p{N}]+')) AS tokens
        FROM support_tickets)
),
scored AS (
    SELECT a.ticket_id, b.ticket_id AS match_ticket_id,
           count(*) / sqrt(any_value(a.n_tokens * b.n_tokens)) AS similarity
    FROM words AS a JOIN words AS b USING (token)
    WHERE a.is_open AND NOT b.is_open
    GROUP BY ALL
)
SELECT ticket_id,
       row_number() OVER (PARTITION BY ticket_id ORDER BY round(similarity, 6) DESC, match_ticket_id)::INT AS rank,
       match_ticket_id, similarity
FROM scored
WHERE round(similarity, 6) >= 0.5
QUALIFY rank <= 3
