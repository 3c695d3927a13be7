-- with: completed_spark_work, newest_stages, newest_spark_jobs
SELECT *, count(*) AS completions
FROM (
    SELECT app_name, entity, status FROM completed_spark_work
    UNION ALL
    SELECT app_name, 'stage', status FROM newest_stages s
    WHERE skipped AND EXISTS (
        SELECT 1 FROM newest_spark_jobs j
        WHERE j.app_id = s.app_id AND list_contains(j.stage_ids, s.stage_id)
            AND j.duration IS NOT NULL)
)
GROUP BY ALL
