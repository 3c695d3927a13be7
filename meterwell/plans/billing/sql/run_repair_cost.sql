-- with: result_charges, current_jobs
SELECT workspace_id, job_id, run_id, name AS job_name, repairs, list_cost, repair_time_seconds
FROM (
    SELECT workspace_id, job_id, run_id, count(*) - 1 AS repairs,
        floor((epoch_us(max(period_end_time) FILTER (result_state = 'SUCCEEDED'))
            - epoch_us(min(period_end_time))) / 1e6)::BIGINT AS repair_time_seconds
    FROM job_run_timeline WHERE result_state IS NOT NULL GROUP BY ALL
)
LEFT JOIN (
    SELECT workspace_id, job_id, run_id, sum(list_cost) AS list_cost
    FROM result_charges WHERE result_state != 'SUCCEEDED' GROUP BY ALL
) USING (workspace_id, job_id, run_id)
LEFT JOIN current_jobs USING (workspace_id, job_id)
WHERE repairs > 0
