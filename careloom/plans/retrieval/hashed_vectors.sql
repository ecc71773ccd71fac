-- The hashed vector of every passage and question.
-- uses: chunk_documents, valid_records
WITH texts AS (
    SELECT text FROM chunk_documents
    UNION SELECT question FROM support_requests WHERE question IS NOT NULL
    UNION SELECT question FROM valid_records
),
summed AS (
    SELECT text,
           [('0x' || md5(token)[:8])::BIGINT FOR token IN regexp_extract_all(lower(text), '[\p{L}\p{N}]+')] AS hashes
    FROM texts
)
SELECT text, sqrt(list_dot_product(sums, sums)) AS norm, if(norm > 0, [value / norm FOR value IN sums], NULL) AS vector
FROM (
    SELECT text,
           [
               (len([h FOR h IN hashes IF h % 128 = i]) - len([h FOR h IN hashes IF h % 128 = i + 64]))::DOUBLE
               FOR i IN range(64)
           ] AS sums
    FROM summed)
