-- How often each term occurs in each passage.
-- uses: chunk_documents
SELECT source, doc_id, chunk_no, term, count(*) AS tf
FROM (SELECT *, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}]+')) AS term FROM chunk_documents)
GROUP BY ALL
