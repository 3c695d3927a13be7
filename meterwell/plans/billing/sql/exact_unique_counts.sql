SELECT usage_date, workspace_id, count(*) AS records,
    count(DISTINCT nullif(usage_metadata.cluster_id, '')) AS clusters,
    count(DISTINCT workspace_id || ' ' || usage_metadata.job_run_id) AS runs
FROM billing_usage
WHERE workspace_id IS NOT NULL
GROUP BY GROUPING SETS (usage_date, workspace_id, ())
