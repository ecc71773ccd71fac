-- uses: transcribe_audio, entity_patterns
WITH kept AS (
    SELECT path, modified_at AS created_at, transcript, (FROM entity_patterns) AS pattern
    FROM transcribe_audio JOIN data_files USING (path)
    WHERE trim(transcript, ' ') <> ''
    QUALIFY path = min(path) OVER (PARTITION BY content)
),
drafts AS (
    SELECT path, created_at,
           regexp_replace(trim(transcript, ' '), pattern[1], '[MASKED]', 'g') AS after_email,
           regexp_replace(after_email, pattern[2], '\1[MASKED]', 'g') AS after_imei,
           list_reduce([after_imei] || pattern[3:], lambda text, kind: regexp_replace(text, kind, '[MASKED]', 'g'))
               AS description,
           string_split(regexp_replace(description, '([.!?]) ', '\1' || chr(10), 'g'), chr(10)) AS cut
    FROM kept
),
occurrences AS (
    SELECT *, count(*) OVER (PARTITION BY path, token) AS frequency
    FROM (
        SELECT *, unnest(regexp_extract_all(lower(sentence), '[\p{L}\p{N}]+')) AS token
        FROM (SELECT path, trim(unnest(cut), ' ') AS sentence, generate_subscripts(cut, 1) AS sentence_no FROM drafts))
),
summaries AS (
    SELECT path, first(sentence ORDER BY mean DESC, sentence_no) AS summary
    FROM (SELECT path, sentence_no, sentence, sum(frequency) / count(*) AS mean FROM occurrences GROUP BY ALL)
    GROUP BY path
),
labels AS (
    SELECT path,
           first(label ORDER BY total DESC, label) FILTER (rule_set = 'category') AS category,
           first(label ORDER BY total DESC, label) FILTER (rule_set = 'priority') AS priority,
           list(label) FILTER (rule_set = 'sentiment' AND label IN ('positive', 'negative')) AS moods
    FROM (
        SELECT path, rule_set, label, sum(weight) AS total
        FROM (SELECT DISTINCT path, token FROM occurrences) JOIN term_rules ON token = lower(term)
        GROUP BY ALL)
    GROUP BY path
)
SELECT path, created_at, description, category, coalesce(priority, 'low') AS priority,
       if(len(moods) = 2, 'mixed', coalesce(moods[1], 'neutral')) AS sentiment, summary
FROM drafts LEFT JOIN labels USING (path) LEFT JOIN summaries USING (path)
