WITH turns AS (
    SELECT * FROM conversations WHERE turn IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY conv_id, turn ORDER BY role NULLS LAST, text NULLS LAST) = 1
),
pairs AS (
    SELECT conv_id, turn, text AS question, lead(text) OVER chat AS answer, md5(lower(trim(text, ' '))) AS question_md5
    FROM turns
    WINDOW chat AS (PARTITION BY conv_id ORDER BY turn)
    QUALIFY role = 'user' AND lead(role) OVER chat = 'assistant' AND trim(question, ' ') <> ''
        AND trim(answer, ' ') <> ''
)
SELECT * FROM pairs
QUALIFY row_number() OVER (PARTITION BY question_md5 ORDER BY conv_id, turn) = 1
ORDER BY question_md5
LIMIT 100
