-- uses: message_tokens
WITH glossary AS (
    SELECT lower(term) AS word, first(label ORDER BY weight DESC, rule_id) AS meaning
    FROM term_rules WHERE rule_set = 'glossary' GROUP BY word
),
pieces AS (
    SELECT interaction_id, unnest(cut) AS piece, generate_subscripts(cut, 1) AS piece_no
    FROM (SELECT *, regexp_extract_all(issue_description, '[\p{L}\p{N}]+|[^\p{L}\p{N}]+') AS cut FROM message_tokens)
),
glossed AS (
    SELECT interaction_id,
           count(meaning) / greatest(count_if(regexp_matches(piece, '[\p{L}\p{N}]')), 1) AS share,
           string_agg(coalesce(meaning, piece), '' ORDER BY piece_no) AS text
    FROM pieces LEFT JOIN glossary ON word = lower(piece)
    GROUP BY interaction_id
)
SELECT interaction_id, if(issue_description = '', 0, share)::DOUBLE AS coverage,
       if(share >= 0.5, text, issue_description) AS translated
FROM message_tokens LEFT JOIN glossed USING (interaction_id)
