-- uses: distinct_interactions, return_policy_lookup
SELECT name, interaction_id, date_time, issue_category, issue_description,
       count(*) OVER (PARTITION BY name) AS n_interactions,
       count(*) FILTER (is_return) OVER (PARTITION BY name) AS n_returns,
       count(*) OVER (PARTITION BY name, issue_category) AS n_same_category,
       (SELECT policy_details FROM return_policy_lookup) AS policy_details,
       (SELECT last_updated FROM return_policy_lookup) AS policy_updated
FROM distinct_interactions
WHERE name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY name ORDER BY date_time DESC NULLS LAST, interaction_id DESC) = 1
