-- with: result_charges, current_jobs
SELECT workspace_id, usage_date, job_id, name AS job_name, runs, failures, list_cost, last_seen_ms
FROM (
    SELECT workspace_id, period_end_time::DATE AS usage_date, job_id, count(*) AS runs,
        count(*) FILTER (result_state IN ('ERROR', 'FAILED', 'TIMED_OUT')) AS failures,
        epoch_ms(max(period_end_time)) AS last_seen_ms
    FROM job_run_timeline WHERE result_state IS NOT NULL GROUP BY ALL
)
LEFT JOIN (
    SELECT workspace_id, usage_date, job_id, sum(list_cost) AS list_cost
    FROM result_charges WHERE result_state IN ('ERROR', 'FAILED', 'TIMED_OUT') GROUP BY ALL
) USING (workspace_id, usage_date, job_id)
LEFT JOIN current_jobs USING (workspace_id, job_id)
