-- uses: eval_dataset_merge, trace_record_pairs, eval_groundedness, eval_relevance
WITH highest AS (
    SELECT dataset, record_id FROM eval_dataset_merge QUALIFY version = max(version) OVER (PARTITION BY dataset)
),
scores AS (
    SELECT dataset, app_version, unnest(['precision', 'groundedness', 'relevance', 'chunk_relevance']) AS metric,
           unnest([fact_precision, groundedness, relevance, precision_at_k]) AS score
    FROM highest JOIN trace_record_pairs USING (record_id)
    JOIN eval_groundedness USING (trace_id) JOIN eval_relevance USING (trace_id)
)
SELECT dataset, app_version, metric, count(*) AS n_pairs, count(score) AS n_scored, avg(score) AS mean_score
FROM scores
GROUP BY ALL
