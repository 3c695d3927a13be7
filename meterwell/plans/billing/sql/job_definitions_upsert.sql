-- with: current_jobs
SELECT workspace_id, job_id, version_id, name, change_time,
    coalesce(list_sort(map_entries(tags)), []) AS tags
FROM current_jobs
