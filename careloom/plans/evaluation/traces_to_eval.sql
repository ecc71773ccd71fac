-- uses: distinct_traces, feedback_consensus, valid_records
SELECT question_key, trace_id, question, answer AS expected_answer,
       coalesce(array_to_string(list_sort(list_distinct(doc_ids)), ','), '') AS expected_docs,
       count(*) OVER (PARTITION BY question_key) AS n_traces
FROM distinct_traces JOIN feedback_consensus USING (trace_id)
WHERE error IS NULL AND question_key <> '' AND trim(answer, ' ') <> '' AND label = 'good'
  AND question_key NOT IN (SELECT question_key FROM valid_records)
QUALIFY row_number() OVER (PARTITION BY question_key ORDER BY ts DESC NULLS LAST, trace_id DESC) = 1
