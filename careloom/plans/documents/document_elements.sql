-- uses: successful_calls
WITH members AS (
    SELECT call_id, unnest(elements) AS member, generate_subscripts(elements, 1) AS element_no
    FROM (
        SELECT call_id, json_extract(reply, '$.document.elements[*]') AS elements
        FROM successful_calls WHERE endpoint = 'parser')
)
SELECT call_id, element_no::INT AS element_no, member ->> '$.type' AS element_type, member ->> '$.content' AS content
FROM members
