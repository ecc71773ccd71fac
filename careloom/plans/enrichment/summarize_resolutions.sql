WITH pieces AS (
    SELECT ticket_id, trim(unnest(cut), ' ') AS sentence, generate_subscripts(cut, 1) AS sentence_no
    FROM (SELECT *, string_split(regexp_replace(resolution, '([.!?]) ', '\1' || chr(10), 'g'), chr(10)) AS cut
          FROM support_tickets)
),
occurrences AS (
    SELECT *, count(*) OVER (PARTITION BY ticket_id, token) AS frequency
    FROM (SELECT *, unnest(regexp_extract_all(lower(sentence), '[\p{L}\p{N}]+')) AS token FROM pieces)
),
scored AS (SELECT ticket_id, sentence_no, sentence, sum(frequency) / count(*) AS mean FROM occurrences GROUP BY ALL)
SELECT ticket_id, first(sentence ORDER BY mean DESC, sentence_no) AS summary, max(mean) AS score,
       count(sentence)::INT AS n_sentences
FROM support_tickets LEFT JOIN scored USING (ticket_id)
GROUP BY ticket_id
