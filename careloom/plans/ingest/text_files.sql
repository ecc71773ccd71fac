-- Every file as text with its byte order mark dropped and CRLF read as LF; null unless it is UTF-8.
SELECT path, modified_at,
       replace(regexp_replace(try(decode(content)), '^\x{FEFF}', ''), chr(13) || chr(10), chr(10)) AS text
FROM data_files
