-- uses: invoice_details, invoice_line_items, pricing_lines
WITH items AS (SELECT path, count(*) AS n_items, sum(amount) AS items_total FROM invoice_line_items GROUP BY path),
in_table AS (
    SELECT path, first(money[4] ORDER BY element_no, row_no) AS table_total
    FROM pricing_lines WHERE cells[1] = 'Total' GROUP BY path
),
in_text AS (
    SELECT path,
           try_cast(translate(regexp_extract(total_amount, '^-?\$\d[\d,]*\.\d\d$'), '$,', '') AS DECIMAL(14, 2))
               AS text_total
    FROM invoice_details
)
SELECT path, coalesce(n_items, 0)::INT AS n_items, items_total::DECIMAL(14, 2) AS items_total,
       coalesce(text_total, table_total) AS stated_total,
       CASE WHEN text_total IS NOT NULL THEN 'text' WHEN table_total IS NOT NULL THEN 'table' END AS total_source,
       CASE items_total = stated_total WHEN TRUE THEN 'match' WHEN FALSE THEN 'mismatch' ELSE 'incomplete' END AS status
FROM in_text LEFT JOIN items USING (path) LEFT JOIN in_table USING (path)
