-- uses: valid_records, retrieval_eval, hashed_vectors, embed_chunks
WITH pairs AS (
    SELECT record_id, source, doc_id, chunk_no, round(list_dot_product(asked.vector, chunk.embedding), 6) AS score
    FROM (SELECT DISTINCT record_id, vector FROM valid_records JOIN hashed_vectors ON text = question) AS asked,
         embed_chunks AS chunk
),
nearest AS (
    SELECT record_id, unnest(best) AS doc_id, generate_subscripts(best, 1) AS rank
    FROM (
        SELECT record_id, arg_min(doc_id, (-score, source, doc_id, chunk_no), 5) AS best
        FROM pairs WHERE score > 0 GROUP BY record_id)
),
scored AS (
    SELECT record_id, 'keyword' AS method, recall, reciprocal_rank FROM retrieval_eval
    UNION ALL
    SELECT record.record_id, 'vector', count(DISTINCT doc_id) / any_value(list_unique(docs)), coalesce(1 / min(rank), 0)
    FROM valid_records AS record
    LEFT JOIN nearest ON nearest.record_id = record.record_id AND list_contains(docs, doc_id)
    WHERE len(docs) > 0
    GROUP BY record.record_id
)
SELECT dataset, method, count(*) AS n_records, avg(recall) AS mean_recall, avg(reciprocal_rank) AS mean_reciprocal_rank
FROM scored JOIN valid_records USING (record_id)
GROUP BY dataset, method
