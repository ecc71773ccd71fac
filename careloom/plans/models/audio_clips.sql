-- The recordings among the files.
SELECT * FROM data_files WHERE starts_with(path, 'audio/') AND regexp_matches(path, '(?i)\.(mp3|m4a|wav)$')
