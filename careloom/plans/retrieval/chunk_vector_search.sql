-- uses: embed_chunks, hashed_vectors
WITH scored AS (
    SELECT request_id, source, doc_id, chunk_no, list_dot_product(asked.vector, chunk.embedding) AS score
    FROM support_requests JOIN hashed_vectors AS asked ON text = question, embed_chunks AS chunk
)
SELECT request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY round(score, 6) DESC, source, doc_id, chunk_no)::INT AS rank,
       source, doc_id, chunk_no, score
FROM scored
WHERE round(score, 6) > 0
QUALIFY rank <= 5
