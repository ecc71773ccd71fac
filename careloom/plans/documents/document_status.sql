-- uses: successful_calls, document_elements
SELECT call_id, reply IS NOT NULL AS valid_json,
       try_cast(trim(regexp_extract(reply -> '$.document.page_count', '^(-?\d+|"\d+")$'), '"') AS INT) AS page_count,
       reply ->> '$.error_status' AS parse_error,
       if(json_type(reply, '$.document.elements') = 'ARRAY', json_array_length(reply, '$.document.elements'), NULL)::INT
           AS n_elements,
       if(n_elements IS NULL, NULL, coalesce(n_found, 0))::INT AS n_tables
FROM successful_calls
LEFT JOIN (SELECT call_id, count(*) AS n_found FROM document_elements WHERE element_type = 'table' GROUP BY call_id)
    USING (call_id)
WHERE endpoint = 'parser'
