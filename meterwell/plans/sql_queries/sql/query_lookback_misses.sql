-- with: ended_queries
SELECT query_id, workspace_id, warehouse_id, duration, due_poll_ms,
    ceil((due_poll_ms - query_start_time_ms) / 1000)::BIGINT AS needed_lookback_seconds
FROM (
    SELECT *, (query_end_time_ms // 60000 + unnest([0, 1, 2])) * 60000 AS due_poll_ms
    FROM ended_queries
)
WHERE query_end_time_ms >= due_poll_ms - 65000 AND query_end_time_ms < due_poll_ms - 5000
    AND query_start_time_ms < due_poll_ms - 600000
