-- uses: distinct_traces
WITH sentences AS (
    SELECT trace_id, passage_tokens, list_distinct(regexp_extract_all(lower(sentence), '[\p{L}\p{N}]+')) AS claim
    FROM (SELECT *, unnest(regexp_split_to_array(answer, '\n|[.!?] ')) AS sentence FROM distinct_traces)
),
checked AS (
    SELECT trace_id, list_max([len(list_intersect(claim, held)) FOR held IN passage_tokens]) * 5 >= len(claim) * 3
        AS supported
    FROM sentences
    WHERE len(claim) > 0
)
SELECT trace_id, count(checked.trace_id)::INT AS n_sentences, (count(*) FILTER (supported))::INT AS n_supported,
       n_supported / nullif(n_sentences, 0) AS groundedness
FROM distinct_traces LEFT JOIN checked USING (trace_id)
GROUP BY trace_id
