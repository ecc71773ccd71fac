-- uses: route_requests, cited_answers
WITH routes AS (
    SELECT request_id, list(specialist ORDER BY specialist) AS chosen FROM route_requests GROUP BY request_id
),
histories AS (
    SELECT name, sum(n) AS total, string_agg(category || '=' || n, '; ' ORDER BY category) AS listed
    FROM (SELECT name, coalesce(issue_category, '(none)') AS category, count(*) AS n
        FROM cust_service_data GROUP BY ALL)
    GROUP BY name
),
handled AS (
    SELECT request_id, array_to_string(chosen, ',') AS specialists,
           if('documents' IN chosen, answer, NULL) AS answer, if('documents' IN chosen, citations, NULL) AS citations,
           if('lookup' IN chosen, coalesce(total, 0), NULL)::BIGINT AS n_interactions,
           if('lookup' IN chosen, coalesce(listed, ''), NULL) AS history
    FROM support_requests JOIN routes USING (request_id) JOIN cited_answers USING (request_id)
    LEFT JOIN histories USING (name)
)
SELECT *,
       concat_ws(
           chr(10) || chr(10),
           if(citations = '',
              'No help article covers this question. Next step: open a ticket so that an agent can look into it.',
              answer || ' (Sources: ' || citations || ') Next step: try this, and reply if it does not help.'),
           if(history = '',
              'No interactions are on record under this name.',
              'Interactions on record: ' || n_interactions || ' (' || history || ').')
       ) AS response
FROM handled
