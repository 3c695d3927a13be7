-- with: priced_job_usage, current_jobs
SELECT workspace_id, usage_date, job_id, name AS job_name, min(run_as) AS run_as,
    count(DISTINCT run_id) AS runs, sum(list_cost) AS list_cost,
    epoch_ms(max(usage_end_time)) AS last_seen_ms
FROM priced_job_usage LEFT JOIN current_jobs USING (workspace_id, job_id)
GROUP BY ALL
