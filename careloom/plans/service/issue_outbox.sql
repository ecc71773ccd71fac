-- uses: distinct_interactions, ticket_error_codes
WITH words AS (
    SELECT *, unnest(regexp_extract_all(replace(issue_description, '_', ' '), '(?i)\b(ERR|BIL|E)-?\d{3,5}\b')) AS word
    FROM distinct_interactions
    WHERE customer_id IS NOT NULL AND lower(trim(issue_category, ' ')) IN ('device issue', 'technical support')
),
reports AS (SELECT DISTINCT * EXCLUDE (word), upper(regexp_replace(word, '-?(\d+)', '-\1')) AS error_code FROM words),
filed AS (SELECT * FROM ticket_error_codes JOIN support_tickets USING (ticket_id) WHERE in_description)
SELECT customer_id || ':' || error_code AS issue_key, count(*) AS n_reports, min(date_time) AS first_reported,
       error_code || ' reported by customer ' || customer_id AS title,
       arg_max(issue_description, interaction_id) AS body
FROM reports ANTI JOIN filed USING (customer_id, error_code)
GROUP BY customer_id, error_code
