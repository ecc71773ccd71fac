-- Every return with the number of the customer's returns in the year before it.
-- uses: distinct_interactions
SELECT *,
       (SELECT count(*) FROM distinct_interactions AS earlier
        WHERE earlier.is_return AND earlier.name = later.name AND later.day - earlier.day BETWEEN 1 AND 365
       ) AS prior_returns
FROM distinct_interactions AS later
WHERE is_return
