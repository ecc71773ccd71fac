SELECT request_id, shape, '{"' || shape || '":[{"role":"user","content":' || to_json(question) || '}]}' AS payload
FROM (SELECT *, unnest(['input', 'messages']) AS shape FROM support_requests)
