-- with: ended_queries
WITH scored AS (
    SELECT *, 'spill' AS listing, metrics.spill_to_disk_bytes::DOUBLE AS score, -score AS rank
    FROM ended_queries WHERE score > 0
    UNION ALL
    SELECT *, 'shuffle', metrics.network_sent_bytes::DOUBLE AS score, -score
    FROM ended_queries WHERE score > 0
    UNION ALL
    SELECT *, 'row_ratio',
        100 * metrics.rows_produced_count / metrics.rows_read_count AS score, score
    FROM ended_queries WHERE metrics.rows_read_count > 0 AND score IS NOT NULL
)
SELECT listing, (row_number() OVER (PARTITION BY listing ORDER BY rank, query_id))::INT AS place,
    query_id, score, left(query_text, if(listing = 'row_ratio', 100, 4096)) AS query_text,
    w.url || '/sql/warehouses/' || warehouse_id || '/monitoring?queryId=' || query_id AS query_link
FROM scored q LEFT JOIN resource_list w ON w.resource_id = q.workspace_id
QUALIFY place <= 100
