SELECT article_id, title, row_number() OVER versions::INT AS version_no, last_updated AS valid_from,
       lead(last_updated) OVER versions AS valid_to, valid_to IS NULL AS is_current
FROM knowledge_base
WHERE article_type = 'Policy' AND title IS NOT NULL AND last_updated IS NOT NULL
WINDOW versions AS (PARTITION BY title ORDER BY last_updated, article_id)
