-- with: spark_times
WITH matched AS (
    SELECT *, regexp_replace(job_group, '^\s+|\s+$', '', 'g') AS trimmed,
        regexp_extract(
            trimmed, '^[^_]+_[^_]+_job-(\d+)-run-(\d+)-action-\d+$', ['job', 'run']) AS task,
        regexp_extract(trimmed, '^[^_]+_[^_]+_dlt-([[:xdigit:]-]+)$', 1) AS dataflow,
        if(regexp_full_match(trimmed, '[[:xdigit:]-]+(#[[:xdigit:]-]+){2}'),
            string_split(trimmed, '#'), NULL) AS flow,
        try_cast(task['job'] AS BIGINT) IS NOT NULL
            AND try_cast(task['run'] AS BIGINT) IS NOT NULL AS fits
    FROM spark_jobs
)
SELECT j.* REPLACE (lower(status) AS status), s.ms AS submission_ms, c.ms AS completion_ms,
    c.ms - s.ms AS duration, c.ms IS NULL AND coalesce(completion_time, '') != '' AS bad_completion,
    if(fits, try_cast(task.job AS BIGINT), NULL) AS job_id,
    if(fits, try_cast(task.run AS BIGINT), NULL) AS task_run_id,
    coalesce(nullif(dataflow, ''), flow[1]) AS pipeline_id, flow[2] AS flow_id, flow[3] AS update_id
FROM matched j
LEFT JOIN spark_times s ON s.text = submission_time
LEFT JOIN spark_times c ON c.text = completion_time
