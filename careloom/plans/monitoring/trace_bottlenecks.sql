-- uses: distinct_traces
WITH steps AS (
    SELECT trace_id, app_version, step, sum(duration_ms) AS ms,
           row_number() OVER (PARTITION BY trace_id ORDER BY ms DESC, step) = 1 AS is_slowest
    FROM (SELECT trace_id, app_version, unnest(spans, recursive := TRUE) FROM distinct_traces)
    WHERE step IS NOT NULL AND duration_ms IS NOT NULL
    GROUP BY trace_id, app_version, step
)
SELECT app_version, step, count(*) AS n_traces, sum(ms)::BIGINT AS total_ms, max(ms)::BIGINT AS max_ms,
       total_ms / nullif(sum(total_ms) OVER (PARTITION BY app_version), 0) AS time_share,
       count(*) FILTER (is_slowest) AS n_slowest
FROM steps
GROUP BY app_version, step
