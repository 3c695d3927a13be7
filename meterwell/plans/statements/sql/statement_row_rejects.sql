-- with: judged_statement_rows, readable_responses
SELECT response_id, row_index, fault[1] AS reason, fault[2] AS cell
FROM judged_statement_rows WHERE fault IS NOT NULL
UNION ALL
SELECT DISTINCT response_id, NULL, 'bad_body', NULL
FROM api_responses ANTI JOIN readable_responses USING (response_id)
WHERE endpoint = 'statement'
