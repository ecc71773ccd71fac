-- Each trace with every record of its question, and the scores that depend on the record.
-- uses: distinct_traces, valid_records
SELECT trace_id, app_version, answer, record_id, guidelines,
       row_number() OVER (PARTITION BY trace_id ORDER BY updated_at DESC NULLS LAST, record_id DESC) = 1 AS is_newest,
       CASE WHEN len(facts) > 0 THEN
           len(list_intersect(answer_tokens, regexp_extract_all(lower(array_to_string(facts, ' ')), '[\p{L}\p{N}]+')))
           / nullif(len(answer_tokens), 0) END AS fact_precision,
       if(len(docs) > 0, 'judged', 'overlap') AS basis,
       if(len(docs) > 0,
          [coalesce(list_contains(docs, doc_id), FALSE) FOR doc_id IN doc_ids],
          [coalesce(len(list_intersect(asked_tokens, held)) * 2 >= nullif(len(asked_tokens), 0), FALSE)
           FOR held IN passage_tokens]) AS relevant,
       list_avg(relevant::INT[]) AS precision_at_k
FROM distinct_traces LEFT JOIN valid_records USING (question_key)
