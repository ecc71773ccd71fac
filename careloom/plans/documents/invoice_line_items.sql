-- uses: pricing_lines
SELECT path, row_number() OVER (PARTITION BY path ORDER BY element_no, row_no)::INT AS line_no, cells[1] AS item,
       try_cast(regexp_extract(cells[2], '^\d+$') AS INT) AS quantity,
       try_cast(money[3] AS DECIMAL(12, 2)) AS unit_price, try_cast(money[4] AS DECIMAL(12, 2)) AS amount
FROM pricing_lines
WHERE cells[1] <> 'Total'
