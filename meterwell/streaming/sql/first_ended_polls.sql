SELECT *
FROM query_history
WHERE status IN ('FINISHED', 'FAILED', 'CANCELED') AND query_end_time_ms IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY polled_at) = 1
