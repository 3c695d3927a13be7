-- with: first_ended_polls
SELECT query_id, q.workspace_id, warehouse_id, name AS warehouse_name, statement_type, status,
    left(query_text, 4096) AS query_text, status = 'FAILED' AS is_error,
    if(is_error, error_message, NULL) AS error_message, query_start_time_ms, query_end_time_ms,
    duration
FROM first_ended_polls q LEFT JOIN resource_list ON resource_id = warehouse_id
