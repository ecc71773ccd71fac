-- uses: successful_calls
WITH predictions AS (
    SELECT call_id, json_extract(reply, '$.predictions[0]') AS prediction,
           CASE WHEN json_type(prediction, '$.text') = 'VARCHAR' THEN 'text'
                WHEN json_type(prediction, '$.transcript') = 'VARCHAR' THEN 'transcript'
                WHEN json_type(prediction) = 'VARCHAR' THEN 'string'
                WHEN prediction IS NOT NULL THEN 'json' END AS found_in
    FROM successful_calls
    WHERE endpoint = 'speech'
)
SELECT call_id,
       CASE found_in WHEN 'text' THEN prediction ->> '$.text' WHEN 'transcript' THEN prediction ->> '$.transcript'
                     WHEN 'string' THEN prediction ->> '$' ELSE prediction::VARCHAR END AS transcript,
       found_in, if(found_in IS NULL, 'no_predictions', NULL) AS error
FROM predictions
