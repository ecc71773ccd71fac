-- The successful calls of the log, with the body as JSON where it is well-formed.
SELECT *, CASE WHEN json_valid(body) THEN body END::JSON AS reply
FROM (SELECT DISTINCT * FROM endpoint_logs WHERE http_status = 200)
