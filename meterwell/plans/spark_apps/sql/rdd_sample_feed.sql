-- with: response_entries
WITH rdds AS (
    SELECT * RENAME (entry_index AS rdd_index), (e -> 'dataDistribution')::JSON[] AS shares,
        (e -> 'partitions')::JSON[] AS blocks
    FROM response_entries WHERE endpoint = 'rdds'
), samples AS (
    SELECT *, 'rdd' AS kind, NULL AS position, e AS own FROM rdds
    UNION ALL SELECT *, 'distribution', generate_subscripts(shares, 1), unnest(shares) FROM rdds
    UNION ALL SELECT *, 'partition', generate_subscripts(blocks, 1), unnest(blocks) FROM rdds
)
SELECT response_id, rdd_index, kind AS sample, (position - 1)::INT AS entry_index,
    polled_at, app_id,
    app_name, coalesce((e ->> 'id')::BIGINT, 0) AS rdd_id, e ->> 'name' AS rdd_name,
    coalesce((own ->> 'memoryUsed')::BIGINT, 0) AS memory_used,
    coalesce((own ->> 'diskUsed')::BIGINT, 0) AS disk_used,
    if(kind = 'rdd', coalesce((own ->> 'numPartitions')::BIGINT, 0), NULL) AS num_partitions,
    if(kind = 'rdd', coalesce((own ->> 'numCachedPartitions')::BIGINT, 0), NULL)
        AS num_cached_partitions,
    if(kind != 'distribution', own ->> 'storageLevel', NULL) AS storage_level,
    if(kind = 'distribution', coalesce((own ->> 'memoryRemaining')::BIGINT, 0), NULL)
        AS memory_remaining,
    if(kind = 'distribution', coalesce((own ->> 'onHeapMemoryUsed')::BIGINT, 0), NULL)
        AS on_heap_memory_used,
    if(kind = 'distribution', coalesce((own ->> 'offHeapMemoryUsed')::BIGINT, 0), NULL)
        AS off_heap_memory_used,
    if(kind = 'partition', own ->> 'blockName', NULL) AS block_name,
    if(kind = 'partition', coalesce(array_to_string((own -> 'executors')::TEXT[], ','), ''), NULL)
        AS executor_ids
FROM samples
