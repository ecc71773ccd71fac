WITH votes AS (
    SELECT trace_id, reviewer_role, lower(trim(label, ' ')) AS vote
    FROM (SELECT DISTINCT * FROM trace_feedback)
    WHERE reviewer_role IN ('expert', 'user') AND vote IN ('good', 'bad', 'unsure')
    QUALIFY reviewer_id IS NULL OR row_number() OVER (
        PARTITION BY trace_id, reviewer_role, reviewer_id ORDER BY created_at DESC NULLS LAST, feedback_id DESC) = 1
),
winners AS (
    SELECT trace_id, reviewer_role, vote, count(*) AS n, sum(n) OVER (PARTITION BY trace_id, reviewer_role) AS total
    FROM votes
    GROUP BY trace_id, reviewer_role, vote
    QUALIFY row_number() OVER (PARTITION BY trace_id ORDER BY reviewer_role, n DESC, vote) = 1
)
SELECT trace_id, reviewer_role AS decided_by, vote AS label, coalesce(total, 0)::BIGINT AS n_votes,
       n / total AS agreement
FROM (SELECT DISTINCT trace_id FROM traces) LEFT JOIN winners USING (trace_id)
