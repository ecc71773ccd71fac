-- uses: counted_returns, invoice_details, return_policy_lookup
WITH latest AS (
    SELECT * FROM counted_returns
    WHERE name IS NOT NULL AND date_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY date_time DESC, interaction_id DESC) = 1
),
invoices AS (
    SELECT path, customer_name, try_cast(regexp_extract(invoice_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS invoice_date
    FROM invoice_details
)
SELECT name, interaction_id, prior_returns, path AS invoice_path, invoice_date,
       (day - invoice_date)::INT AS days_since_invoice, policy_id,
       CASE WHEN path IS NULL THEN 'no_invoice'
            WHEN policy_id IS NULL THEN 'no_policy'
            WHEN days_since_invoice > if(defective, defective_window_days, window_days) THEN 'outside_window'
            WHEN prior_returns >= max_returns THEN 'too_many_returns'
            ELSE 'eligible' END AS decision
FROM latest
LEFT JOIN invoices ON customer_name = name AND invoice_date <= day
LEFT JOIN (SELECT * FROM policies SEMI JOIN return_policy_lookup USING (policy_id)) ON TRUE
QUALIFY row_number() OVER (PARTITION BY name ORDER BY invoice_date DESC, path) = 1
