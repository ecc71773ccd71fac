-- uses: ticket_error_codes
WITH coded AS (SELECT * FROM ticket_error_codes JOIN support_tickets USING (ticket_id))
SELECT ticket.ticket_id, ticket.error_code,
       row_number() OVER (
           PARTITION BY ticket.ticket_id, ticket.error_code ORDER BY fix.resolved_at DESC, fix.ticket_id)::INT AS rank,
       fix.ticket_id AS fix_ticket_id, fix.resolved_at AS fix_resolved_at, fix.resolution
FROM coded AS ticket
JOIN coded AS fix ON fix.error_code = ticket.error_code AND fix.resolved_at < ticket.created_at
WHERE ticket.in_description AND fix.resolution IS NOT NULL AND fix.ticket_id <> ticket.ticket_id
QUALIFY rank <= 3
