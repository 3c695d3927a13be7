-- with: recent_job_usage, current_jobs
SELECT (row_number() OVER (ORDER BY list_cost DESC, workspace_id, job_id, run_id))::INT AS place, *
FROM (
    SELECT workspace_id, job_id, run_id, name AS job_name, sum(list_cost) AS list_cost,
        epoch_ms(max(usage_end_time)) AS last_seen_ms
    FROM recent_job_usage LEFT JOIN current_jobs USING (workspace_id, job_id)
    WHERE run_id IS NOT NULL
    GROUP BY ALL
)
QUALIFY place <= 100
