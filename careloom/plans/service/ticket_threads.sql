WITH RECURSIVE
mentions AS (
    SELECT * FROM (SELECT ticket_id AS a, unnest(regexp_extract_all(description, 'TICK-\d+')) AS b FROM support_tickets)
    WHERE b IN (SELECT ticket_id FROM support_tickets)
),
links AS (SELECT a, b FROM mentions UNION SELECT b, a FROM mentions),
reached (ticket_id, origin) AS (
    SELECT ticket_id, ticket_id FROM support_tickets
    UNION
    SELECT b, origin FROM reached JOIN links ON a = ticket_id WHERE origin < b
)
SELECT ticket_id, thread_id,
       count(*) OVER thread AS n_tickets,
       count(*) FILTER (resolution IS NULL) OVER thread AS n_unresolved,
       min(created_at) OVER thread AS opened_at
FROM support_tickets
JOIN (SELECT ticket_id, min(origin) AS thread_id FROM reached GROUP BY ticket_id) USING (ticket_id)
WINDOW thread AS (PARTITION BY thread_id)
