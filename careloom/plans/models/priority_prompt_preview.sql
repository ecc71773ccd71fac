SELECT ticket_id,
       'Analyze the support ticket and assign priority. The output must only be one word from this list: '
       || '[low, medium, high, critical]. Do not add any extra text. Ticket: ' || description AS prompt
FROM support_tickets
ORDER BY ticket_id
LIMIT 10
