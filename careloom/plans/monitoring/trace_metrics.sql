-- uses: distinct_traces
SELECT CASE grouping(trace_date, app_version) WHEN 0 THEN 'day_version' WHEN 1 THEN 'day' ELSE 'total' END AS grain,
       trace_date, app_version, count(*) AS n_requests, count(DISTINCT user_id) AS n_users, count(error) AS n_errors,
       coalesce(sum(tokens), 0)::BIGINT AS n_tokens,
       quantile_cont(latency_ms, 0.5) AS p50_ms, quantile_cont(latency_ms, 0.95) AS p95_ms
FROM (SELECT *, ts::DATE AS trace_date FROM distinct_traces WHERE ts IS NOT NULL)
GROUP BY ROLLUP (trace_date, app_version)
HAVING n_requests > 0
