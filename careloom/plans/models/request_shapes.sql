-- The request shapes of each endpoint, in the order in which they are tried.
SELECT * FROM (VALUES
    ('speech', 'split_int', 1), ('speech', 'split_str', 2), ('speech', 'inputs', 3),
    ('assistant', 'input', 1), ('assistant', 'messages', 2)
) AS shapes (endpoint, shape, attempt)
