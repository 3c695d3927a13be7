SELECT *
FROM query_history
QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY polled_at DESC) = 1
    AND status IN ('FINISHED', 'FAILED', 'CANCELED') AND query_end_time_ms IS NOT NULL
