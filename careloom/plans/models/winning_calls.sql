-- For each input, the newest successful call in the first shape that has one.
-- uses: successful_calls, request_shapes
SELECT endpoint, input_sha256, attempt, shape, call_id, body
FROM successful_calls JOIN request_shapes USING (endpoint, shape)
QUALIFY row_number() OVER (PARTITION BY endpoint, input_sha256 ORDER BY attempt, call_id DESC) = 1
