-- uses: invoice_files, document_elements
WITH lines AS (
    SELECT path, generate_subscripts(pieces, 1) AS line_no,
           regexp_replace(unnest(pieces), '^[[:space:]]+|[[:space:]]+$', '', 'g') AS line
    FROM (SELECT path, regexp_split_to_array(text, '[\n\f]') AS pieces FROM invoice_files)
),
typed AS (
    SELECT *, CASE WHEN line = '' THEN 'blank'
                   WHEN starts_with(line, '# ') THEN 'title'
                   WHEN regexp_matches(line, '^#{2,6} ') THEN 'section_header'
                   WHEN starts_with(line, '|') THEN 'table'
                   ELSE 'text' END AS element_type
    FROM lines
),
marked AS (
    SELECT *, element_type IN ('title', 'section_header')
              OR element_type IS DISTINCT FROM lag(element_type) OVER (PARTITION BY path ORDER BY line_no) AS opens
    FROM typed
),
elements AS (
    SELECT path, element_no, element_type,
           string_agg(regexp_replace(line, '^#{1,6} ', ''), chr(10) ORDER BY line_no) AS content
    FROM (SELECT *, count_if(opens) OVER (PARTITION BY path ORDER BY line_no) AS element_no
        FROM marked WHERE line <> '')
    GROUP BY path, element_no, element_type
    UNION ALL
    SELECT path, element_no, element_type, content FROM invoice_files JOIN document_elements USING (call_id)
)
SELECT path, coalesce(element_no, 0)::INT AS element_no, element_type, content, page_count, parse_error
FROM invoice_files LEFT JOIN elements USING (path)
