-- uses: distinct_traces
SELECT window_start, app_version, count(*) AS n_requests, count(error) AS n_errors,
       coalesce(sum(tokens), 0)::BIGINT AS n_tokens, avg(latency_ms) AS mean_latency_ms,
       max(latency_ms) AS max_latency_ms
FROM (
    SELECT *, time_bucket(INTERVAL 30 MINUTES, ts) - unnest([INTERVAL 0 MINUTES, INTERVAL 30 MINUTES]) AS window_start
    FROM distinct_traces WHERE ts IS NOT NULL)
GROUP BY ALL
