-- uses: chunk_documents, chunk_terms
SELECT *, ln(1 + ((SELECT count(*) FROM chunk_documents) - n_chunks + 0.5) / (n_chunks + 0.5)) AS idf
FROM (
    SELECT term, count(*) AS n_chunks, count(DISTINCT (source, doc_id)) AS n_docs, sum(tf)::BIGINT AS n_occurrences
    FROM chunk_terms GROUP BY term)
