SELECT workspace_id, as_of, state, count(*) AS runs
FROM (
    SELECT workspace_id, as_of, state, start_ms
    FROM generate_series(TIMESTAMP '2025-03-24', TIMESTAMP '2025-04-07', INTERVAL 1 HOUR) h(as_of)
    JOIN job_runs ON polled_at <= as_of
    QUALIFY row_number() OVER (PARTITION BY workspace_id, run_id, as_of ORDER BY polled_at DESC) = 1
)
WHERE start_ms >= epoch_ms(as_of - INTERVAL 24 HOUR)
    AND state IN ('BLOCKED', 'WAITING', 'PENDING', 'QUEUED', 'RUNNING', 'TERMINATING')
GROUP BY ALL
