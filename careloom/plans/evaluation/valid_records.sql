-- The evaluation records that have a question, with their expectations read.
WITH parsed AS (
    SELECT DISTINCT *,
           CASE WHEN json_valid(inputs) THEN inputs END AS asked,
           CASE WHEN json_valid(expectations) THEN expectations END AS expected
    FROM eval_records
)
SELECT *, asked ->> '$.question' AS question, lower(trim(question, ' ')) AS question_key,
       [json_extract_string(x, '$') FOR x IN json_extract(expected, '$.expected_facts[*]') IF json_type(x) = 'VARCHAR']
           AS facts,
       [json_extract_string(x, '$') FOR x IN json_extract(expected, '$.expected_docs[*]') IF json_type(x) = 'VARCHAR']
           AS docs
FROM parsed
WHERE json_type(asked, '$.question') = 'VARCHAR' AND question_key <> ''
