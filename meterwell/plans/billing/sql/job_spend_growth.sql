-- with: priced_job_usage, current_jobs
SELECT *, recent_cost - earlier_cost AS growth
FROM (
    SELECT workspace_id, job_id, name AS job_name,
        sum(list_cost) FILTER (usage_date BETWEEN '2025-03-30' AND '2025-04-06') AS recent_cost,
        sum(list_cost) FILTER (usage_date BETWEEN '2025-03-23' AND '2025-03-29') AS earlier_cost
    FROM priced_job_usage LEFT JOIN current_jobs USING (workspace_id, job_id)
    GROUP BY ALL
)
WHERE growth IS NOT NULL
