SELECT policy_id, policy, policy_details, last_updated
FROM policies
WHERE policy = 'Device Return and Exchange Policy'
ORDER BY last_updated DESC NULLS LAST, policy_id DESC
LIMIT 1
