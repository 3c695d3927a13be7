-- with: ended_queries
SELECT query_id, q.workspace_id, w.name AS workspace_name, w.url AS workspace_url, warehouse_id,
    h.name AS warehouse_name, h.creator AS warehouse_creator, statement_type, status,
    left(query_text, 4096) AS query_text, plans_state, status = 'FAILED' AS is_error,
    if(is_error, error_message, NULL) AS error_message, user_id, user_name, executed_as_user_id,
    executed_as_user_name, query_start_time_ms, execution_end_time_ms, query_end_time_ms, duration,
    is_final, metrics.*
FROM ended_queries q
LEFT JOIN resource_list w ON w.resource_id = q.workspace_id
LEFT JOIN resource_list h ON h.resource_id = q.warehouse_id
WHERE query_end_time_ms >= epoch_ms(TIMESTAMP '2025-03-24 23:59:55')
    AND query_end_time_ms < epoch_ms(TIMESTAMP '2025-04-06 23:59:55')
