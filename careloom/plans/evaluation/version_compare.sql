-- uses: distinct_traces, eval_groundedness, eval_relevance
WITH scores AS (
    SELECT question_key, app_version, unnest(['groundedness', 'relevance']) AS metric,
           unnest([groundedness, relevance]) AS score
    FROM distinct_traces JOIN eval_groundedness USING (trace_id) JOIN eval_relevance USING (trace_id)
    WHERE question IS NOT NULL
),
shared AS (
    SELECT metric, avg(score) FILTER (app_version = 'v2') AS base, avg(score) FILTER (app_version = 'v3') AS candidate
    FROM scores GROUP BY metric, question_key HAVING base + candidate IS NOT NULL
)
SELECT metric, count(base) AS n_questions, avg(base) AS base_mean, avg(candidate) AS candidate_mean,
       candidate_mean - base_mean AS mean_change,
       count(*) FILTER (candidate - base > 1e-9) AS n_wins,
       count(*) FILTER (abs(candidate - base) <= 1e-9) AS n_ties,
       count(*) FILTER (base - candidate > 1e-9) AS n_losses
FROM (SELECT unnest(['groundedness', 'relevance']) AS metric) LEFT JOIN shared USING (metric)
GROUP BY metric
