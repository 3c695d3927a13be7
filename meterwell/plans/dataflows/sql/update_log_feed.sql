-- with: timed_log_entries
SELECT event_id, event_ms, workspace_id, event_type, level, maturity_level, message,
    error IS NOT NULL AS is_error, if(is_error, coalesce(error.fatal, false), NULL) AS error_fatal,
    coalesce(error.exceptions, []) AS exceptions, origin.*
FROM timed_log_entries
WHERE event_ms >= epoch_ms(TIMESTAMP '2025-03-25')
