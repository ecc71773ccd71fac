-- uses: invoice_details
SELECT invoice_number, path, customer_name,
       try_cast(regexp_extract(invoice_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS invoice_date,
       try_cast(translate(regexp_extract(total_amount, '^-?\$\d[\d,]*\.\d\d$'), '$,', '') AS DECIMAL(12, 2))
           AS total_amount,
       count(*) OVER (PARTITION BY invoice_number) AS n_files
FROM invoice_details JOIN data_files USING (path)
WHERE invoice_number IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY invoice_number ORDER BY modified_at DESC, path DESC) = 1
