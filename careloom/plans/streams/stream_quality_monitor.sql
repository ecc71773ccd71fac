-- uses: distinct_traces, eval_precision, eval_groundedness, eval_relevance, eval_chunk_relevance
SELECT trace_id, ts, app_version, fact_precision, groundedness, relevance, precision_at_k AS chunk_relevance
FROM distinct_traces JOIN eval_precision USING (trace_id) JOIN eval_groundedness USING (trace_id)
JOIN eval_relevance USING (trace_id) JOIN eval_chunk_relevance USING (trace_id)
