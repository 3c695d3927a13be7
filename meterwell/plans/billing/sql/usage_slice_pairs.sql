-- with: priced_job_usage
SELECT workspace_id, job_id, run_id, usage_date, usage_end_time, record_id, list_cost,
    period_end_time, result_state
FROM priced_job_usage JOIN job_run_timeline USING (workspace_id, job_id, run_id)
WHERE date_trunc('hour', usage_start_time)
    BETWEEN date_trunc('hour', period_start_time) AND date_trunc('hour', period_end_time)
