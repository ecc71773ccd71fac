-- uses: distinct_traces
SELECT trace_id,
       if(answer IS NULL, NULL, len(list_intersect(asked_tokens, answer_tokens)) / nullif(len(asked_tokens), 0))
           AS relevance
FROM distinct_traces
