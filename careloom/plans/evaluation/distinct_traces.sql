-- Each trace once, with the distinct tokens of its question, its answer and each of its passages.
SELECT *, lower(trim(question, ' ')) AS question_key,
       list_distinct(regexp_extract_all(lower(question), '[\p{L}\p{N}]+')) AS asked_tokens,
       list_distinct(regexp_extract_all(lower(answer), '[\p{L}\p{N}]+')) AS answer_tokens,
       [regexp_extract_all(lower(coalesce(passage.text, '')), '[\p{L}\p{N}]+') FOR passage IN retrieved]
           AS passage_tokens,
       [passage.doc_id FOR passage IN retrieved] AS doc_ids
FROM (SELECT DISTINCT ON (trace_id) * FROM traces)
