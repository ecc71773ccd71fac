SELECT name, issue_category, count(*)::INT AS returns_last_12_months, DATE '2025-06-01' AS todays_date
FROM cust_service_data
WHERE name IS NOT NULL
GROUP BY name, issue_category
