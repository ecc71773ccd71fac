-- uses: successful_calls
WITH shaped AS (
    SELECT call_id, body, reply,
           [
               json_extract_string(part, '$') FOR part IN json_extract(reply, '$.output[*].content[*].text')
               IF json_type(part) = 'VARCHAR' AND part::VARCHAR <> '""'
           ] AS parts,
           CASE WHEN json_type(reply, '$.output_text') = 'VARCHAR'
               AND (reply ->> '$.output_text') <> '' THEN 'output_text'
                WHEN len(parts) > 0 THEN 'output'
                WHEN json_type(reply, '$.choices[0].message.content') IN ('VARCHAR', 'NULL') THEN 'choices'
                ELSE 'raw' END AS found_in
    FROM successful_calls
    WHERE endpoint = 'assistant'
)
SELECT call_id,
       CASE found_in WHEN 'output_text' THEN reply ->> '$.output_text' WHEN 'output' THEN array_to_string(parts,
           chr(10))
                     WHEN 'choices' THEN reply ->> '$.choices[0].message.content' ELSE body END AS answer,
       found_in
FROM shaped
