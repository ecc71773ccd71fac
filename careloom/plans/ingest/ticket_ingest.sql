-- uses: text_files
WITH cut AS (
    SELECT path,
           regexp_extract(
               text, '(?sm)\A(.*?)^---\nDESCRIPTION:\n---$(.*?)(?:^---\nRESOLUTION:\n---$(.*))?\z',
               ['header', 'description', 'resolution']) AS part
    FROM text_files
    WHERE starts_with(path, 'support_tickets/')
),
trimmed AS (
    SELECT path,
           [
               regexp_extract(part.header, '(?m)^' || name || ':(.*)', 1)
               FOR name IN ['Ticket ID', 'Customer ID', 'Subscription ID', 'Category', 'Priority', 'Status',
                            'Created', 'Agent ID', 'Resolved']
           ] || [part.description, part.resolution] AS raw,
           [nullif(regexp_replace(piece, '^[[:space:]]+|[[:space:]]+$', '', 'g'), '') FOR piece IN raw] AS value,
           [
               try_cast(regexp_extract(piece, '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?$') AS TIMESTAMP)
               FOR piece IN [value[7], value[9]]
           ] AS times
    FROM cut
)
SELECT path, value[1] AS ticket_id, value[2] AS customer_id, value[3] AS subscription_id, value[4] AS category,
       value[5] AS priority, value[6] AS status, times[1] AS created_at, value[8] AS agent_id,
       times[2] AS resolved_at, value[10] AS description, value[11] AS resolution
FROM trimmed
WHERE value[1] IS NOT NULL
