SELECT split_part(path, '/', 1) AS volume,
       substr(path, strpos(path, '/') + 1) AS rel_path,
       split_part(path, '/', -1) AS file_name,
       octet_length(content) AS n_bytes,
       sha256(content) AS sha256
FROM data_files
WHERE regexp_matches(path, '^(knowledge_base|support_tickets|invoice|audio)/')
