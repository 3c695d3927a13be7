-- with: job_run_feed
SELECT *, coalesce(end_ms, start_ms) AS event_ms, split_part(workspace_name, '.', 1) AS workspace,
    workspace_url || '/jobs/' || job_id || '/runs/' || run_id AS run_link
FROM job_run_feed
