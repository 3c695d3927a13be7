-- with: folded_updates
SELECT update_id, workspace_id, pipeline_id, status, creation_ms, wait_start_ms, start_ms,
    completion_ms, completion_ms - creation_ms AS duration,
    if(completion_ms IS NULL, NULL, coalesce(start_ms, completion_ms) - wait_start_ms)
        AS wait_duration,
    completion_ms - start_ms AS run_duration
FROM folded_updates
WHERE horizon = 'all' AND creation_ms IS NOT NULL
