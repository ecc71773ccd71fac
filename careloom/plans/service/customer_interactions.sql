SELECT interaction_id, date_time::DATE AS purchase_date, issue_category, issue_description, name
FROM cust_service_data
WHERE name = 'Quorvane Fleet Desk'
