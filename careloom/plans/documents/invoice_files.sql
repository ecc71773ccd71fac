-- Each invoice file with its text, or else with the call that parsed it.
-- uses: successful_calls, document_status
WITH files AS (
    SELECT *, regexp_matches(path, '\.(md|txt)$') AS is_text FROM data_files WHERE starts_with(path, 'invoice/')
),
newest AS (SELECT input_sha256, max(call_id) AS call_id FROM successful_calls WHERE endpoint = 'parser' GROUP BY ALL)
SELECT path, try(decode(content)) AS text, NULL AS call_id, len(string_split(text, chr(12)))::INT AS page_count,
       if(text IS NULL, 'bad_encoding', NULL) AS parse_error, text IS NOT NULL AS has_elements
FROM files
WHERE is_text
UNION ALL
SELECT path, NULL, call_id, page_count,
       CASE WHEN call_id IS NULL THEN 'no_reply' WHEN NOT valid_json THEN 'bad_reply' ELSE parse_error END,
       n_elements IS NOT NULL
FROM files LEFT JOIN newest ON input_sha256 = sha256(content) LEFT JOIN document_status USING (call_id)
WHERE NOT is_text
