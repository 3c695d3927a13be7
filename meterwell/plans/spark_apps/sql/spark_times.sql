-- Every valid time text of a Spark job, stage or task, with its epoch milliseconds.
SELECT text, epoch_ms(try_strptime(text, '%Y-%m-%dT%H:%M:%S.%gGMT')) AS ms
FROM (
    SELECT unnest([submission_time, completion_time]) AS text FROM spark_jobs
    UNION
    SELECT unnest([submission_time, first_task_launched_time, completion_time]) FROM spark_stages
    UNION
    SELECT unnest([task.launch_time FOR task IN map_values(tasks)]) FROM spark_stages
)
WHERE regexp_full_match(text, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}GMT')
