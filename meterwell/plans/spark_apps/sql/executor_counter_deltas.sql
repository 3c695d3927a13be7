-- with: executor_sample_feed
WITH counters AS (
    SELECT response_id, entry_index, app_id, executor_id, polled_at,
        total_duration AS duration_delta, total_gc_time AS gc_delta, completed_tasks AS tasks_delta,
        total_input_bytes AS input_delta, total_shuffle_read AS shuffle_read_delta,
        total_shuffle_write AS shuffle_write_delta
    FROM executor_sample_feed
)
SELECT response_id, entry_index, app_id, executor_id, polled_at,
    COLUMNS('_delta$') - if(lag(COLUMNS('_delta$')) OVER samples <= COLUMNS('_delta$'),
        lag(COLUMNS('_delta$')) OVER samples, 0)
FROM counters
WINDOW samples AS (PARTITION BY app_id, executor_id ORDER BY polled_at, response_id, entry_index)
