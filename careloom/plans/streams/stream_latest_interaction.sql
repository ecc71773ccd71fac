-- uses: customer_context
SELECT name, interaction_id, date_time, issue_category, issue_description FROM customer_context
