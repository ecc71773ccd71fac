-- uses: trace_record_pairs
SELECT trace_id, basis, coalesce(len(relevant), 0)::INT AS n_retrieved, precision_at_k,
       if(n_retrieved > 0, coalesce(1 / list_position(relevant, TRUE), 0), NULL) AS reciprocal_rank
FROM trace_record_pairs
WHERE is_newest
