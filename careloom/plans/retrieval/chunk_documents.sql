-- uses: knowledge_union
WITH windows AS (
    SELECT source, doc_id, words, unnest(range(len(words) // 160 + 1)) AS k
    FROM (SELECT source, doc_id, regexp_extract_all(text, '[^[:space:]]+') AS words FROM knowledge_union)
)
SELECT source, doc_id, k::INT AS chunk_no, least(200, len(words) - 160 * k)::INT AS n_words,
       array_to_string(words[160 * k + 1:160 * k + 200], ' ') AS text
FROM windows
WHERE len(words) > if(k = 0, 0, 160 * (k - 1) + 200)
