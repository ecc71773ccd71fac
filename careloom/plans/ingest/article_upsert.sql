-- uses: article_ingest
WITH candidates AS (
    SELECT article_id, title, last_updated, body, NULL AS path, NULL AS modified_at FROM knowledge_base
    UNION ALL
    SELECT article_id, title, last_updated, body, path, modified_at FROM article_ingest JOIN data_files USING (path)
)
SELECT article_id, title, last_updated, body,
       CASE WHEN path IS NULL THEN 'kept'
            WHEN article_id IN (SELECT article_id FROM knowledge_base) THEN 'updated'
            ELSE 'inserted' END AS outcome,
       path AS source_path
FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY article_id ORDER BY last_updated DESC NULLS LAST, modified_at DESC NULLS FIRST, path DESC) = 1
