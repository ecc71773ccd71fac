-- uses: distinct_traces, eval_groundedness
WITH candidates AS (
    SELECT *,
           (SELECT count(DISTINCT feedback_id) FROM trace_feedback AS vote
            WHERE vote.trace_id = trace.trace_id AND reviewer_role = 'user' AND lower(trim(label, ' ')) = 'bad')
                AS n_bad
    FROM distinct_traces AS trace JOIN eval_groundedness USING (trace_id)
    WHERE groundedness IS NOT NULL
        AND trace_id NOT IN (SELECT trace_id FROM trace_feedback WHERE reviewer_role = 'expert')
)
SELECT trace_id, app_version,
       row_number() OVER (PARTITION BY app_version ORDER BY n_bad DESC, groundedness, trace_id)::INT AS rank,
       n_bad, groundedness, question, answer
FROM candidates
QUALIFY rank <= 50
