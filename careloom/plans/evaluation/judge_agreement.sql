-- uses: distinct_traces, eval_groundedness, feedback_consensus
WITH rated AS (
    SELECT app_version, groundedness >= 0.6 AS passed, label = 'good' AS good
    FROM distinct_traces JOIN eval_groundedness USING (trace_id) JOIN feedback_consensus USING (trace_id)
    WHERE groundedness IS NOT NULL AND decided_by = 'expert' AND label IN ('good', 'bad')
),
counted AS (
    SELECT app_version,
           count(*) FILTER (passed AND good) AS n_pass_good, count(*) FILTER (passed AND NOT good) AS n_pass_bad,
           count(*) FILTER (NOT passed AND good) AS n_fail_good,
           count(*) FILTER (NOT passed AND NOT good) AS n_fail_bad,
           avg((passed = good)::INT) AS agreement,
           avg(passed::INT) * avg(good::INT) + avg((NOT passed)::INT) * avg((NOT good)::INT) AS chance
    FROM rated
    GROUP BY app_version
)
SELECT * EXCLUDE (chance), (agreement - chance) / nullif(1 - chance, 0) AS kappa FROM counted
