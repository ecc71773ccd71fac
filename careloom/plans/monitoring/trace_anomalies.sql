-- uses: distinct_traces
WITH timed AS (
    SELECT date_trunc('hour', ts) AS hour_start, ts, latency_ms, error
    FROM distinct_traces WHERE ts IS NOT NULL AND latency_ms IS NOT NULL
),
hours AS (
    SELECT hour_start, count(*) AS n_requests, count(error) AS n_errors, avg(latency_ms) AS mean_latency_ms,
           sum(sum(latency_ms)) OVER day_before / sum(count(*)) OVER day_before AS baseline_ms
    FROM timed
    GROUP BY hour_start
    WINDOW day_before AS (ORDER BY hour_start RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 HOUR PRECEDING)
)
SELECT *, coalesce(mean_latency_ms > 2 * baseline_ms, FALSE) AS is_anomaly FROM hours
