SELECT date_time::DATE AS purchase_date, issue_category, issue_description, name
FROM cust_service_data
ORDER BY date_time DESC NULLS LAST, interaction_id DESC
LIMIT 1
