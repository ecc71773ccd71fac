-- uses: distinct_traces, feedback_consensus
WITH uses AS (
    SELECT DISTINCT trace_id, ts, label, doc_ids[1] AS first_id, unnest(doc_ids) AS article_id
    FROM distinct_traces JOIN feedback_consensus USING (trace_id)
)
SELECT article_id, count(trace_id) AS n_traces, count(*) FILTER (first_id = article_id) AS n_first,
       count(*) FILTER (label = 'good') AS n_good, count(*) FILTER (label = 'bad') AS n_bad,
       n_bad / nullif(n_good + n_bad, 0) AS bad_share, max(ts) AS last_retrieved
FROM knowledge_base LEFT JOIN uses USING (article_id)
GROUP BY article_id
