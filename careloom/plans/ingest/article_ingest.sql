-- uses: text_files
WITH cut AS (
    SELECT path, string_split(text, chr(10)) AS lines, list_position(lines, '---') AS separator
    FROM text_files
    WHERE starts_with(path, 'knowledge_base/')
),
headers AS (
    SELECT path,
           array_to_string(lines[separator + 1:], chr(10)) AS body,
           [
               nullif(regexp_replace(
                   substr([line FOR line IN lines[:separator] IF starts_with(line, name)][1], length(name) + 1),
                   '^[[:space:]]+|[[:space:]]+$', '', 'g'), '')
               FOR name IN ['ID:', 'Type:', 'Category:', 'Subcategory:', 'Title:', 'Tags:',
                            'Last Updated:', 'Generated:']
           ] AS header,
           [
               try_cast(regexp_extract(value, '^\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?$') AS TIMESTAMP)
               FOR value IN header[7:8]
           ] AS times,
           [regexp_replace(tag, '^[[:space:]]+|[[:space:]]+$', '', 'g') FOR tag IN string_split(header[6], ',')]
               AS listed
    FROM cut
    WHERE separator IS NOT NULL
)
SELECT path, header[1] AS article_id, header[2] AS article_type, header[3] AS category, header[4] AS subcategory,
       header[5] AS title,
       list_filter(listed, lambda tag, i: tag <> '' AND list_position(listed, tag) = i) AS tags,
       times[1] AS last_updated, times[2] AS generated_at,
       regexp_replace(coalesce(body, ''), '^[[:space:]]+|[[:space:]]+$', '', 'g') AS body
FROM headers
WHERE header[1] IS NOT NULL
