-- uses: request_shapes, winning_calls
WITH last_calls AS (
    SELECT endpoint, input_sha256, shape, arg_max(coalesce(http_status::VARCHAR, 'timeout'), call_id) AS status
    FROM endpoint_logs SEMI JOIN request_shapes USING (endpoint, shape)
    GROUP BY ALL
),
statuses AS (
    SELECT endpoint, input_sha256,
           string_agg(shape || '=' || coalesce(status, 'untried'), '; ' ORDER BY attempt) AS listed
    FROM (SELECT DISTINCT endpoint, input_sha256 FROM last_calls)
    JOIN request_shapes USING (endpoint)
    LEFT JOIN last_calls USING (endpoint, input_sha256, shape)
    GROUP BY endpoint, input_sha256
)
SELECT endpoint, input_sha256, attempt, shape, body AS response, if(attempt IS NULL, listed, NULL) AS errors
FROM statuses LEFT JOIN winning_calls USING (endpoint, input_sha256)
