-- uses: valid_records, question_rankings
SELECT record_id, any_value(list_unique(docs))::INT AS n_expected, count(DISTINCT doc_id)::INT AS n_found,
       n_found / n_expected AS recall, coalesce(1 / min(rank), 0) AS reciprocal_rank
FROM valid_records AS record
LEFT JOIN question_rankings AS hit ON hit.question = record.question AND list_contains(docs, doc_id)
WHERE len(docs) > 0
GROUP BY record_id
