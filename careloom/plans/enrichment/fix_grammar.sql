WITH steps AS (
    SELECT DISTINCT interaction_id, issue_description,
           trim(regexp_replace(issue_description, '[[:space:]]+', ' ', 'g'), ' ') AS spaced,
           regexp_replace(spaced, ' ([,.!?;:])', '\1', 'g') AS attached,
           regexp_replace(attached, '(,),+|(!)!+|(\?)\?+', '\1\2\3', 'g') AS single
    FROM cust_service_data
)
SELECT interaction_id,
       if(regexp_matches(single, '^[a-z]'), upper(single[1]) || single[2:], single) AS fixed_text,
       fixed_text <> issue_description AS changed
FROM steps
