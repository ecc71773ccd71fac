-- uses: distinct_traces
SELECT trace_id, ts::DATE AS trace_date, app_version, question, prompt, answer, error,
       coalesce(len(retrieved), 0)::INT AS n_retrieved, coalesce(array_to_string(doc_ids, ','), '') AS doc_ids
FROM distinct_traces
