-- with: spark_times
SELECT stage.* REPLACE (lower(status) AS status), s.ms AS submission_ms,
    f.ms AS first_task_launched_ms, c.ms AS completion_ms, c.ms - f.ms AS duration,
    c.ms IS NULL AND coalesce(completion_time, '') != '' AS bad_completion,
    coalesce(lower(status) = 'skipped', false) AS skipped
FROM spark_stages stage
LEFT JOIN spark_times s ON s.text = submission_time
LEFT JOIN spark_times f ON f.text = first_task_launched_time
LEFT JOIN spark_times c ON c.text = completion_time
QUALIFY row_number() OVER (PARTITION BY app_id, stage_id, attempt_id ORDER BY polled_at DESC) = 1
