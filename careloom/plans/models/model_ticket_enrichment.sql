-- What the job gives with the stand-in annotator as its model.
-- uses: extract_ticket_fields
WITH replies AS (
    SELECT *, CASE WHEN description IS NULL THEN 'no_input' WHEN length(description) > 2000 THEN 'too_long' END AS failure,
           if(failure IS NULL, ['Network', 'Device', 'Billing'][length(description) % 4 + 1], NULL) AS label,
           if(failure IS NULL, ['positive', 'negative', 'neutral', 'mixed'][length(description) % 5 + 1], NULL) AS mood
    FROM support_tickets JOIN extract_ticket_fields USING (ticket_id)
)
SELECT ticket_id, label AS category, mood AS sentiment,
       if(failure IS NULL, device, NULL) AS device,
       if(failure IS NULL, location, NULL) AS location,
       if(failure IS NULL, callback, NULL) AS callback,
       coalesce(failure, if(label IS NULL, 'invalid_reply', NULL)) AS category_error,
       coalesce(failure, if(mood IS NULL, 'invalid_reply', NULL)) AS sentiment_error,
       failure AS fields_error
FROM replies
