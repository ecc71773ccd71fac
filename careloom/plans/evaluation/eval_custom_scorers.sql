-- uses: distinct_traces, trace_record_pairs
SELECT trace_id, 'fast' AS metric, (latency_ms <= 3000)::DOUBLE AS score FROM distinct_traces
UNION ALL
SELECT trace_id, 'cites_source',
       if(answer IS NULL, NULL, coalesce(list_bool_or([contains(answer, doc_id) FOR doc_id IN doc_ids]), FALSE))::DOUBLE
FROM distinct_traces
UNION ALL
SELECT trace_id, 'guidelines',
       list_avg([
           (contains(lower(answer), lower(guideline.phrase)) = (guideline.kind = 'include'))::INT
           FOR guideline IN guidelines IF guideline.kind IN ('include', 'avoid')
       ])
FROM trace_record_pairs
WHERE is_newest
