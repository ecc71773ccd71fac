-- The queue without repeated rows.
SELECT DISTINCT *, date_time::DATE AS day, lower(trim(issue_category, ' ')) = 'returns' AS is_return
FROM cust_service_data
