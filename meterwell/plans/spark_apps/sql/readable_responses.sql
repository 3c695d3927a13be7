SELECT *, body::JSON::JSON[] AS entries
FROM api_responses
WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' END
QUALIFY row_number() OVER (PARTITION BY response_id) = 1
