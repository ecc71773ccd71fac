-- uses: knowledge_index_build, article_upsert, stream_ticket_upsert
WITH merged AS (
    SELECT concat_ws(' ', title, body) AS text FROM article_upsert
    UNION ALL
    SELECT concat_ws(' ', description, resolution) FROM stream_ticket_upsert
),
windows AS (
    SELECT words, unnest(range(len(words) // 160 + 1)) AS k
    FROM (SELECT regexp_extract_all(text, '[^[:space:]]+') AS words FROM merged)
),
chunks AS (
    SELECT row_number() OVER () AS chunk_id, array_to_string(words[160 * k + 1:160 * k + 200], ' ') AS text
    FROM windows
    WHERE len(words) > if(k = 0, 0, 160 * (k - 1) + 200)
),
rebuilt AS (
    SELECT term, count(DISTINCT chunk_id) AS n_chunks, count(*) AS n_occurrences
    FROM (SELECT chunk_id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}]+')) AS term FROM chunks)
    GROUP BY term
)
SELECT term,
       coalesce(built.n_chunks, 0) AS n_chunks_before, coalesce(rebuilt.n_chunks, 0) AS n_chunks_after,
       coalesce(built.n_occurrences, 0) AS n_occurrences_before,
       coalesce(rebuilt.n_occurrences, 0) AS n_occurrences_after
FROM knowledge_index_build AS built FULL JOIN rebuilt USING (term)
WHERE n_chunks_before <> n_chunks_after OR n_occurrences_before <> n_occurrences_after
