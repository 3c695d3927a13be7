-- with: parsed_log_lines
SELECT cluster_id, hostname, file_path, line_no,
    string_split(file_path, '/')[-2] AS spark_context_id, e IS NOT NULL AS parsed,
    e ->> 'Event' AS event_name, e ->> 'App Name' AS app_name,
    ids[1] AS spark_job_id, ids[2] AS stage_id, ids[3] AS task_id
FROM (
    SELECT *,
        CASE WHEN json_valid(line) THEN if(json_type(line) = 'OBJECT', line, NULL) END AS e,
        [if(json_type(id) LIKE '%BIGINT', try_cast(id AS BIGINT), NULL)
            FOR id IN json_extract(e, ['/Job ID', '/Stage Info/Stage ID', '/Task Info/Task ID'])
        ] AS ids
    FROM parsed_log_lines WHERE log_type = 'spark-eventlog'
)
