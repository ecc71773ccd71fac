-- uses: distinct_traces, policy_article_versions
SELECT trace_id, doc_id, in_force.article_id AS in_force_id, in_force_id IS DISTINCT FROM doc_id AS is_stale
FROM (SELECT DISTINCT trace_id, ts, unnest(doc_ids) AS doc_id FROM distinct_traces WHERE ts IS NOT NULL)
JOIN policy_article_versions AS cited ON cited.article_id = doc_id
LEFT JOIN policy_article_versions AS in_force
    ON in_force.title = cited.title AND ts >= in_force.valid_from AND ts < coalesce(in_force.valid_to, 'infinity')
