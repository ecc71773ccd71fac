-- uses: distinct_traces
SELECT question_key, count(*) AS n_asked
FROM distinct_traces
WHERE question_key <> ''
GROUP BY question_key
QUALIFY n_asked * 200 >= sum(n_asked) OVER ()
