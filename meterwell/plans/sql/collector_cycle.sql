-- with: job_run_feed, task_run_feed, job_run_summary, update_feed, flow_feed
-- with: flow_expectation_feed, update_state_summary, update_log_feed, query_feed
-- with: spark_job_feed, spark_stage_feed, spark_task_feed, executor_sample_feed, rdd_sample_feed
SELECT feed, event, count(*) AS row_count, ['env=prod', 'team=data'] AS tags,
    TIMESTAMP '2025-04-07' AS collected_at
FROM (
    SELECT 'job_run_feed' AS feed, event FROM job_run_feed
    UNION ALL SELECT 'task_run_feed', event FROM task_run_feed
    UNION ALL SELECT 'job_run_summary', NULL FROM job_run_summary
    UNION ALL SELECT 'update_feed', event FROM update_feed
    UNION ALL SELECT 'flow_feed', event FROM flow_feed
    UNION ALL SELECT 'flow_expectation_feed', NULL FROM flow_expectation_feed
    UNION ALL SELECT 'update_state_summary', NULL FROM update_state_summary
    UNION ALL SELECT 'update_log_feed', NULL FROM update_log_feed
    UNION ALL SELECT 'query_feed', NULL FROM query_feed
    UNION ALL SELECT 'spark_job_feed', event FROM spark_job_feed
    UNION ALL SELECT 'spark_stage_feed', event FROM spark_stage_feed
    UNION ALL SELECT 'spark_task_feed', event FROM spark_task_feed
    UNION ALL SELECT 'executor_sample_feed', NULL FROM executor_sample_feed
    UNION ALL SELECT 'rdd_sample_feed', NULL FROM rdd_sample_feed
)
GROUP BY feed, event
