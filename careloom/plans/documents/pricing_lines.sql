-- The four-cell lines of the invoices' pricing tables, with each cell also read as money.
-- uses: parse_documents
WITH grids AS (
    SELECT path, element_no,
           [
               [trim(cell, ' ') FOR cell IN string_split(regexp_replace(line, '^\||\|$', '', 'g'), '|')]
               FOR line IN string_split(content, chr(10))
           ] AS grid
    FROM parse_documents
    WHERE element_type = 'table'
)
SELECT *,
       [
           try_cast(translate(regexp_extract(cell, '^-?\$\d[\d,]*\.\d\d$'), '$,', '') AS DECIMAL(14, 2))
           FOR cell IN cells
       ] AS money
FROM (
    SELECT path, element_no, generate_subscripts(grid, 1) AS row_no, unnest(grid) AS cells
    FROM grids WHERE grid[1] = ['Item', 'Qty', 'Unit price', 'Amount'])
WHERE row_no > 2 AND len(cells) = 4
