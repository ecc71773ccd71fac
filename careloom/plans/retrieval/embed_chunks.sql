-- uses: chunk_documents, hashed_vectors
SELECT source, doc_id, chunk_no, norm, vector AS embedding FROM chunk_documents JOIN hashed_vectors USING (text)
