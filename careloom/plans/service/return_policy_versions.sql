-- The dated versions of the return policy, one per date.
SELECT *, lead(last_updated) OVER (ORDER BY last_updated) AS valid_to
FROM policies
WHERE policy_id IN (
    SELECT max(policy_id) FROM policies
    WHERE policy = 'Device Return and Exchange Policy' AND last_updated IS NOT NULL
    GROUP BY last_updated)
