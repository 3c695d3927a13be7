-- with: readable_responses, executor_sample_feed, rdd_sample_feed
SELECT *,
    (SELECT count(DISTINCT executor_id) FROM executor_sample_feed s
        WHERE s.app_id IS NOT DISTINCT FROM a.app_id AND is_active) AS active_executors,
    (SELECT count(DISTINCT (rdd_id, rdd_name, block_name)) FROM rdd_sample_feed s
        WHERE s.app_id IS NOT DISTINCT FROM a.app_id
            AND "sample" = 'partition') AS cached_partitions
FROM (
    SELECT app_id, last(app_name ORDER BY polled_at, response_id) AS app_name
    FROM readable_responses WHERE endpoint IN ('executors', 'rdds') GROUP BY app_id
) a
