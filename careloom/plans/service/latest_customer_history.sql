-- uses: order_history
SELECT *
FROM order_history
WHERE name = (
    SELECT name FROM cust_service_data WHERE name IS NOT NULL
    ORDER BY date_time DESC NULLS LAST, interaction_id DESC LIMIT 1)
