-- uses: distinct_interactions
SELECT name,
       count(*) FILTER (in_period) AS interactions_last_12_months,
       count(*) FILTER (in_period AND is_return) AS returns_last_12_months,
       max(day) FILTER (in_period AND is_return) AS last_return_date
FROM (SELECT *, day > DATE '2024-04-30' AND day <= DATE '2025-04-30' AS in_period FROM distinct_interactions)
WHERE name IS NOT NULL
GROUP BY name
