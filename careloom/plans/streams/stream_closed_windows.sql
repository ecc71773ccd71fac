-- uses: stream_trace_metrics
SELECT *
FROM stream_trace_metrics
WHERE window_start + INTERVAL 1 HOUR <= (SELECT max(ts) FROM traces) - INTERVAL 5 DAYS
