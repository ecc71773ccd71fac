-- uses: distinct_interactions, return_policy_versions
SELECT interaction_id, policy_id, last_updated AS valid_from, valid_to
FROM distinct_interactions
LEFT JOIN return_policy_versions ON day >= last_updated AND day < coalesce(valid_to, DATE 'infinity')
