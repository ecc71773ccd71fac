-- The quoted sentence and the citations for every question that has hits.
-- uses: question_rankings, chunk_documents
WITH hits AS (
    SELECT *, string_split(regexp_replace(text, '([.!?]) ', '\1' || chr(10), 'g'), chr(10)) AS cut
    FROM question_rankings JOIN chunk_documents USING (source, doc_id, chunk_no)
    WHERE rank <= 3
),
sentences AS (
    SELECT question, rank, doc_id, unnest(cut) AS sentence, generate_subscripts(cut, 1) AS sentence_no FROM hits
),
cited AS (
    SELECT question, string_agg(doc_id || '#' || chunk_no, ',' ORDER BY rank) AS citations FROM hits GROUP BY question
)
SELECT question, sentence AS answer, doc_id AS answer_doc_id, citations
FROM sentences JOIN cited USING (question)
QUALIFY row_number() OVER (
    PARTITION BY question
    ORDER BY len(list_intersect(regexp_extract_all(lower(sentence), '[\p{L}\p{N}]+'),
                                regexp_extract_all(lower(question), '[\p{L}\p{N}]+'))) DESC, rank, sentence_no) = 1
