-- uses: trace_record_pairs
SELECT trace_id, record_id, fact_precision FROM trace_record_pairs WHERE is_newest
