-- with: response_entries
WITH texts AS (
    SELECT response_id, entry_index,
        e ->> 'rddBlocks' AS rdd_blocks, e ->> 'memoryUsed' AS memory_used,
        e ->> 'diskUsed' AS disk_used, e ->> 'maxMemory' AS max_memory,
        e ->> 'totalCores' AS total_cores, e ->> 'maxTasks' AS max_tasks,
        e ->> 'activeTasks' AS active_tasks, e ->> 'totalTasks' AS total_tasks,
        e ->> 'completedTasks' AS completed_tasks, e ->> 'failedTasks' AS failed_tasks,
        e ->> 'totalDuration' AS total_duration, e ->> 'totalGCTime' AS total_gc_time,
        e ->> 'totalInputBytes' AS total_input_bytes,
        e ->> 'totalShuffleRead' AS total_shuffle_read,
        e ->> 'totalShuffleWrite' AS total_shuffle_write,
        e ->> '$.memoryMetrics.usedOnHeapStorageMemory' AS used_on_heap_storage_memory,
        e ->> '$.memoryMetrics.usedOffHeapStorageMemory' AS used_off_heap_storage_memory,
        e ->> '$.memoryMetrics.totalOnHeapStorageMemory' AS total_on_heap_storage_memory,
        e ->> '$.memoryMetrics.totalOffHeapStorageMemory' AS total_off_heap_storage_memory,
        e ->> '$.peakMemoryMetrics.JVMHeapMemory' AS peak_jvm_heap_memory,
        e ->> '$.peakMemoryMetrics.JVMOffHeapMemory' AS peak_jvm_off_heap_memory,
        e ->> '$.peakMemoryMetrics.OnHeapExecutionMemory' AS peak_on_heap_execution_memory,
        e ->> '$.peakMemoryMetrics.OnHeapStorageMemory' AS peak_on_heap_storage_memory,
        e ->> '$.peakMemoryMetrics.MinorGCCount' AS peak_minor_gc_count,
        e ->> '$.peakMemoryMetrics.MajorGCCount' AS peak_major_gc_count,
        e ->> '$.peakMemoryMetrics.TotalGCTime' AS peak_total_gc_time
    FROM response_entries WHERE endpoint = 'executors'
)
SELECT response_id, r.entry_index, polled_at, app_id, app_name, r.workspace_id,
    w.name AS workspace_name, cluster_id, c.name AS cluster_name, e ->> 'id' AS executor_id,
    coalesce((e ->> 'isActive')::BOOLEAN, false) AS is_active,
    coalesce((e ->> 'isExcluded')::BOOLEAN, false) AS is_excluded,
    coalesce((e ->> 'isBlacklisted')::BOOLEAN, false) AS is_blacklisted,
    if(regexp_full_match(e ->> 'addTime', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}GMT'),
        epoch_ms(try_strptime(e ->> 'addTime', '%Y-%m-%dT%H:%M:%S.%gGMT')), NULL) AS add_ms,
    numbers.* EXCLUDE (response_id, entry_index)
FROM response_entries r
JOIN (SELECT coalesce(COLUMNS(*)::BIGINT, 0) FROM texts) numbers USING (response_id, entry_index)
LEFT JOIN resource_list w ON w.resource_id = r.workspace_id
LEFT JOIN resource_list c ON c.resource_id = r.cluster_id
