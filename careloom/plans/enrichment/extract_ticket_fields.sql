-- uses: ticket_error_codes
SELECT ticket_id,
       nullif(trim(regexp_extract(description, '(?im)^Device:(.*)', 1), ' '), '') AS device,
       nullif(trim(regexp_extract(description, '(?im)^Location:(.*)', 1), ' '), '') AS location,
       nullif(trim(regexp_extract(description, '(?im)^Callback:(.*)', 1), ' '), '') AS callback,
       if(description IS NULL, NULL, coalesce(codes, '')) AS error_codes
FROM support_tickets
LEFT JOIN (
    SELECT ticket_id, string_agg(error_code, ',' ORDER BY error_code) AS codes
    FROM ticket_error_codes WHERE in_description GROUP BY ticket_id) USING (ticket_id)
