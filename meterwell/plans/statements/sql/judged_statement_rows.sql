-- with: response_entries
WITH cells AS (
    SELECT response_id, entry_index AS row_index, workspace_id,
        [coalesce(cell, '') FOR cell IN e::TEXT[]] AS c
    FROM response_entries WHERE endpoint = 'statement'
), typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(
                c[3], '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
            THEN epoch_us(try_cast(c[3] AS TIMESTAMPTZ)) // 1000 END AS usage_start_ms,
        CASE WHEN regexp_full_match(c[4], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN try_cast(c[4] AS DOUBLE) END AS usage_quantity,
        CASE WHEN regexp_full_match(c[5], '[+-]?\d+') THEN try_cast(c[5] AS BIGINT) END AS job_id,
        CASE WHEN json_valid(c[6]) THEN if(json_type(c[6]) = 'OBJECT', c[6], NULL) END AS tags
    FROM cells
)
SELECT *,
    CASE
        WHEN len(c) IS DISTINCT FROM 9 THEN ['column_count', NULL]
        WHEN c[3] != '' AND usage_start_ms IS NULL THEN ['bad_time', c[3]]
        WHEN c[4] != '' AND usage_quantity IS NULL THEN ['bad_number', c[4]]
        WHEN c[5] != '' AND job_id IS NULL THEN ['bad_integer', c[5]]
        WHEN c[6] != '' AND tags IS NULL THEN ['bad_tags', c[6]]
    END AS fault
FROM typed
