-- uses: invoice_files, parse_documents
WITH texts AS (
    SELECT path,
           coalesce(string_agg(content, chr(10) || chr(10) ORDER BY element_no)
                    FILTER (element_type IN ('title', 'section_header', 'text')), '') AS full_text,
           coalesce(list(content ORDER BY element_no) FILTER (element_type = 'table'), []) AS tables
    FROM parse_documents
    GROUP BY path
),
labelled AS (
    SELECT *, [
        nullif(trim(regexp_extract(full_text, '(?im)^' || label || ':(.*)', 1), ' '), '')
        FOR label IN ['Customer name', 'Customer address', 'Invoice number', 'Invoice date', 'Total amount']
    ] AS field
    FROM texts
)
SELECT path, field[1] AS customer_name, field[2] AS customer_address, field[3] AS invoice_number,
       field[4] AS invoice_date, field[5] AS total_amount,
       if(full_text = '', NULL, concat(
           coalesce('Invoice ' || field[3], 'An unnumbered invoice'), ' of ' || field[4],
           ' bills ', coalesce(field[1], 'an unnamed customer'), ' for ' || field[5], '.')) AS summary,
       full_text, if(has_elements, tables, NULL) AS tables, page_count, parse_error
FROM labelled JOIN invoice_files USING (path)
