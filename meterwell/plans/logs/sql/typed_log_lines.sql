SELECT *,
    CASE
        WHEN regexp_full_match(file_path, '/platform/init_scripts/[^/]+\.std(out|err)\.log')
            THEN if(is_driver, 'driver', 'worker') || '-init-script-' || file_path[-10:-5]
        WHEN NOT is_driver THEN if(
            regexp_full_match(file_path, '/platform/spark/work/app-[^/]+/[^/]+/std(out|err)'),
            'executor-' || right(file_path, 6), NULL)
        WHEN file_path = '/platform/driver/logs/stdout' THEN 'driver-stdout'
        WHEN file_path = '/platform/driver/logs/stderr' THEN 'driver-stderr'
        WHEN file_path = '/platform/driver/logs/log4j-active.log' THEN 'driver-log4j'
        WHEN regexp_full_match(file_path, '/platform/driver/eventlogs/[^/]+/eventlog')
            THEN 'spark-eventlog'
    END AS log_type
FROM log_lines
