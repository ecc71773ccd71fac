-- Each ticket's distinct error codes, and whether its description holds them.
WITH texts AS (
    SELECT ticket_id, description AS text, TRUE AS in_description FROM support_tickets
    UNION ALL
    SELECT ticket_id, resolution, FALSE FROM support_tickets
),
words AS (
    SELECT ticket_id, in_description,
           unnest(regexp_extract_all(replace(text, '_', ' '), '(?i)\b(ERR|BIL|E)-?\d{3,5}\b')) AS word
    FROM texts
)
SELECT ticket_id, upper(regexp_replace(word, '-?(\d+)', '-\1')) AS error_code, bool_or(in_description) AS in_description
FROM words
GROUP BY ALL
