-- uses: order_history, invoice_details, latest_interaction, return_policy_lookup
SELECT request_id,
       (SELECT count(*) FROM order_history WHERE name = request.name) AS n_categories,
       (SELECT count(*) FROM cust_service_data WHERE name = request.name) AS n_interactions,
       (SELECT count(*) FROM invoice_details WHERE customer_name = request.name) AS n_invoices,
       (SELECT purchase_date FROM latest_interaction) AS queue_head_date,
       (SELECT last_updated FROM return_policy_lookup) AS policy_updated
FROM support_requests AS request
