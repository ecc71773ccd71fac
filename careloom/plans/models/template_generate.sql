WITH chosen AS (
    SELECT template_id, version, regexp_extract_all(template, '\{\{\w+\}\}|\{|[^{]+') AS pieces
    FROM prompt_templates WHERE prompt_name = 'reply_draft'
    ORDER BY version DESC, template_id DESC LIMIT 1
)
SELECT DISTINCT interaction_id, template_id, version,
       array_to_string([
           CASE piece WHEN '{{name}}' THEN coalesce(name, '')
                      WHEN '{{issue_category}}' THEN coalesce(issue_category, '')
                      WHEN '{{issue_description}}' THEN coalesce(issue_description, '')
                      ELSE piece END
           FOR piece IN pieces
       ], '') AS prompt
FROM cust_service_data LEFT JOIN chosen ON TRUE
