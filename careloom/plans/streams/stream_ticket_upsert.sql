-- uses: ticket_ingest
SELECT ticket_id, status, resolved_at, description, resolution, path AS source_path
FROM (FROM support_tickets UNION ALL BY NAME FROM ticket_ingest JOIN data_files USING (path))
QUALIFY row_number() OVER (
    PARTITION BY ticket_id ORDER BY resolved_at DESC NULLS LAST, modified_at DESC NULLS FIRST, path DESC) = 1
