SELECT 'knowledge_base' AS source, article_id AS doc_id, title, concat_ws(' ', title, body) AS text FROM knowledge_base
UNION ALL
SELECT 'support_tickets', ticket_id, NULL, concat_ws(' ', description, resolution) FROM support_tickets
