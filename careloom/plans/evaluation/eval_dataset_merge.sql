-- uses: valid_records
SELECT snapshot.dataset, snapshot.version, question_key, record_id, expectations,
       coalesce(len(guidelines), 0)::INT AS n_guidelines, coalesce(len(tags), 0)::INT AS n_tags
FROM (SELECT DISTINCT dataset, version FROM valid_records) AS snapshot
JOIN valid_records AS saved ON saved.dataset = snapshot.dataset AND saved.version <= snapshot.version
QUALIFY row_number() OVER (
    PARTITION BY snapshot.dataset, snapshot.version, question_key
    ORDER BY updated_at DESC NULLS LAST, record_id DESC) = 1
