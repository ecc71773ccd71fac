-- The five best passages by BM25 for every question of the requests, the evaluation records and the calls.
-- uses: chunk_documents, chunk_terms, knowledge_index_build, valid_records, transcript_extract
WITH asked AS (
    SELECT DISTINCT question, unnest(regexp_extract_all(lower(question), '[\p{L}\p{N}]+')) AS term
    FROM (
        SELECT question FROM support_requests
        UNION SELECT question FROM valid_records
        UNION SELECT transcript FROM transcript_extract)
),
postings AS (
    SELECT *, sum(tf) OVER (PARTITION BY source, doc_id, chunk_no)
              / (sum(tf) OVER () / (SELECT count(*) FROM chunk_documents)) AS relative_length
    FROM chunk_terms
),
scored AS (
    SELECT question, source, doc_id, chunk_no,
           sum(idf * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * relative_length))) AS score
    FROM asked JOIN knowledge_index_build USING (term) JOIN postings USING (term)
    WHERE n_chunks * 20 <= (SELECT count(*) FROM chunk_documents)
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY question ORDER BY round(score, 6) DESC, source, doc_id, chunk_no)::INT AS rank
FROM scored
QUALIFY rank <= 5
