-- uses: document_status, document_elements
SELECT call_id,
       coalesce(string_agg(content, chr(10) || chr(10) ORDER BY element_no)
                FILTER (element_type IN ('title', 'section_header', 'text')), '') AS full_text,
       if(n_elements IS NULL, NULL, coalesce(list(content ORDER BY element_no) FILTER (element_type = 'table'), []))
           AS tables
FROM document_status LEFT JOIN document_elements USING (call_id)
GROUP BY call_id, n_elements
