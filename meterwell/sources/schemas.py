"""Explicit schemas for the landed tables and their JSON bodies. Schema inference is never used."""

from __future__ import annotations

from collections.abc import Mapping


def _all(data_type: str, names: str) -> dict[str, str]:
    return dict.fromkeys(names.split(), data_type)


def to_ddl(fields: Mapping[str, str]) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in fields.items())


def _struct(fields: Mapping[str, str]) -> str:
    return f"struct<{to_ddl(fields)}>"


def _array_of_structs(fields: Mapping[str, str]) -> str:
    return f"array<{_struct(fields)}>"


_TAGS_TYPE = "map<string,string>"
_AMOUNT_TYPE = "decimal(18,6)"

USAGE_METADATA = _all(
    "string",
    """cluster_id warehouse_id instance_pool_id node_type job_id job_run_id job_name notebook_id
    notebook_path dlt_pipeline_id dlt_update_id dlt_maintenance_id run_name endpoint_name
    endpoint_id central_clean_room_id""",
)
PRODUCT_FEATURES = {
    **_all("string", "jobs_tier sql_tier dlt_tier"),
    **_all("boolean", "is_serverless is_photon"),
    "serving_type": "string",
}

_RUN_STATUS = {
    "attempt": "int",
    "description": "string",
    **_all("bigint", "start_ms end_ms"),
    **_all(
        "bigint", "queue_duration setup_duration execution_duration cleanup_duration"
    ),
    **_all(
        "string", "state termination_code termination_type cluster_id spark_context_id"
    ),
}

EVENT_ORIGIN = {
    **_all(
        "string",
        """pipeline_id pipeline_name update_id flow_id flow_name cluster_id cloud region host
        dataset_name materialization_name maintenance_id request_id table_id uc_resource_id""",
    ),
    **_all("bigint", "org_id batch_id"),
}
_EXPECTATION = {
    **_all("string", "name dataset"),
    **_all("double", "passed_records failed_records"),
}
_FLOW_PROGRESS = {
    "status": "string",
    "metrics": _struct(_all("double", "backlog_bytes backlog_files num_output_rows")),
    "data_quality": _struct(
        {"dropped_records": "double", "expectations": _array_of_structs(_EXPECTATION)}
    ),
}

QUERY_METRICS = {
    **_all(
        "bigint",
        """compilation_time_ms execution_time_ms result_fetch_time_ms total_time_ms
        task_total_time_ms photon_total_time_ms overloading_queue_start_timestamp
        provisioning_queue_start_timestamp query_compilation_start_timestamp read_bytes
        read_cache_bytes read_remote_bytes read_files_count read_partitions_count rows_read_count
        rows_produced_count pruned_bytes pruned_files_count write_remote_bytes spill_to_disk_bytes
        network_sent_bytes""",
    ),
    "result_from_cache": "boolean",
}

SPARK_JOB_COUNTS = _all(
    "bigint",
    """num_tasks num_active_tasks num_completed_tasks num_skipped_tasks num_failed_tasks
    num_killed_tasks num_completed_indices num_active_stages num_completed_stages
    num_skipped_stages num_failed_stages""",
)
STAGE_TASK_COUNTS = _all(
    "bigint", "num_active_tasks num_complete_tasks num_failed_tasks num_killed_tasks"
)
WORK_METRICS = _all(
    "bigint",
    """executor_deserialize_time executor_run_time executor_cpu_time result_size jvm_gc_time
    result_serialization_time memory_bytes_spilled disk_bytes_spilled peak_execution_memory""",
)
STAGE_IO_METRICS = _all(
    "bigint",
    """input_bytes input_records output_bytes output_records shuffle_fetch_wait_time
    shuffle_remote_bytes_read shuffle_local_bytes_read shuffle_read_records shuffle_write_bytes
    shuffle_write_time shuffle_write_records""",
)
STAGE_PEAK_METRICS = _all(
    "bigint",
    "jvm_heap_memory jvm_off_heap_memory on_heap_execution_memory total_gc_time",
)
TASK_IO_METRICS = {
    "input": _all("bigint", "bytes_read records_read"),
    "output": _all("bigint", "bytes_written records_written"),
    "shuffle_read": _all(
        "bigint", "fetch_wait_time remote_bytes_read local_bytes_read records_read"
    ),
    "shuffle_write": _all("bigint", "bytes_written write_time records_written"),
}
_SPARK_TASK = {
    **_all("bigint", "task_id task_index attempt partition_id"),
    **_all("string", "launch_time executor_id task_locality"),
    "speculative": "boolean",
    "status": "string",
    **_all("bigint", "duration scheduler_delay getting_result_time"),
    "task_metrics": _struct(
        {
            **WORK_METRICS,
            **{
                f"{kind}_metrics": _struct(fields)
                for kind, fields in TASK_IO_METRICS.items()
            },
        }
    ),
}

TABLES = {
    "billing_usage": {
        **_all("string", "record_id account_id workspace_id sku_name cloud"),
        **_all("timestamp_ntz", "usage_start_time usage_end_time"),
        "usage_date": "date",
        "custom_tags": _TAGS_TYPE,
        "usage_unit": "string",
        "usage_quantity": _AMOUNT_TYPE,
        "usage_metadata": _struct(USAGE_METADATA),
        "identity_metadata": _struct({"run_as": "string"}),
        "product_features": _struct(PRODUCT_FEATURES),
        "record_type": "string",
        "ingestion_date": "date",
        **_all("string", "billing_origin_product usage_type"),
    },
    "list_prices": {
        **_all("string", "sku_name cloud account_id"),
        **_all("timestamp_ntz", "price_start_time price_end_time"),
        **_all("string", "currency_code usage_unit"),
        "pricing": _struct({"default": _AMOUNT_TYPE}),
    },
    "job_versions": {
        "version_id": "bigint",
        **_all("string", "workspace_id job_id name"),
        "tags": _TAGS_TYPE,
        "change_time": "timestamp_ntz",
    },
    "job_run_timeline": {
        **_all("string", "workspace_id job_id run_id"),
        **_all("timestamp_ntz", "period_start_time period_end_time"),
        "result_state": "string",
    },
    "resource_list": _all(
        "string",
        """resource_id kind workspace_id name url source creator single_user_name instance_pool_id
        state""",
    ),
    "job_runs": {
        "run_id": "bigint",
        "workspace_id": "string",
        "polled_at": "timestamp_ntz",
        **_all("bigint", "job_id original_attempt_run_id"),
        **_all("string", "run_type run_name trigger_type"),
        "run_duration": "bigint",
        **_RUN_STATUS,
        "tasks": _array_of_structs(
            {
                "task_key": "string",
                "run_id": "bigint",
                "depends_on": "array<string>",
                **_RUN_STATUS,
            }
        ),
    },
    "flow_events": {
        **_all("string", "event_id workspace_id event_type event_time"),
        **_all("string", "level maturity_level message"),
        "origin": _struct(EVENT_ORIGIN),
        "details": _struct(
            {
                "update_progress": _struct({"state": "string"}),
                "flow_progress": _struct(_FLOW_PROGRESS),
            }
        ),
        "error": _struct(
            {
                "fatal": "boolean",
                "exceptions": _array_of_structs(_all("string", "class_name message")),
            }
        ),
    },
    "query_history": {
        **_all("string", "query_id workspace_id"),
        "polled_at": "timestamp_ntz",
        **_all(
            "string",
            "warehouse_id statement_type status query_text plans_state error_message",
        ),
        "user_id": "bigint",
        "user_name": "string",
        "executed_as_user_id": "bigint",
        "executed_as_user_name": "string",
        **_all(
            "bigint",
            "query_start_time_ms execution_end_time_ms query_end_time_ms duration",
        ),
        "is_final": "boolean",
        "metrics": _struct(QUERY_METRICS),
    },
    "spark_jobs": {
        "app_id": "string",
        "spark_job_id": "bigint",
        "polled_at": "timestamp_ntz",
        **_all("string", "workspace_id cluster_id app_name name description status"),
        **_all("string", "submission_time completion_time job_group"),
        "job_tags": "array<string>",
        "stage_ids": "array<bigint>",
        **SPARK_JOB_COUNTS,
    },
    "spark_stages": {
        "app_id": "string",
        **_all("bigint", "stage_id attempt_id"),
        "polled_at": "timestamp_ntz",
        **_all(
            "string", "workspace_id cluster_id app_name name description details status"
        ),
        **_all("string", "scheduling_pool submission_time first_task_launched_time"),
        "completion_time": "string",
        **_all("bigint", "resource_profile_id num_tasks"),
        **STAGE_TASK_COUNTS,
        **WORK_METRICS,
        **STAGE_IO_METRICS,
        "peak_executor_metrics": _struct(STAGE_PEAK_METRICS),
        "tasks": f"map<string,{_struct(_SPARK_TASK)}>",
    },
    "api_responses": {
        "response_id": "bigint",
        "polled_at": "timestamp_ntz",
        **_all("string", "workspace_id cluster_id app_id app_name endpoint body"),
    },
    "log_lines": {
        **_all("string", "cluster_id hostname file_path"),
        "line_no": "bigint",
        "workspace_id": "string",
        "is_driver": "boolean",
        "collected_at": "timestamp_ntz",
        "line": "string",
    },
}

# JSON keys from Spark's monitoring API for executors and cached RDDs.
EXECUTOR_FLAGS = _all("boolean", "isActive isExcluded isBlacklisted")
EXECUTOR_NUMBERS = _all(
    "bigint",
    """rddBlocks memoryUsed diskUsed maxMemory totalCores maxTasks activeTasks totalTasks
    completedTasks failedTasks totalDuration totalGCTime totalInputBytes totalShuffleRead
    totalShuffleWrite""",
)
EXECUTOR_MEMORY = _all(
    "bigint",
    """usedOnHeapStorageMemory usedOffHeapStorageMemory totalOnHeapStorageMemory
    totalOffHeapStorageMemory""",
)
EXECUTOR_PEAKS = _all(
    "bigint",
    """JVMHeapMemory JVMOffHeapMemory OnHeapExecutionMemory OnHeapStorageMemory MinorGCCount
    MajorGCCount TotalGCTime""",
)
_RDD_DISTRIBUTION = _all(
    "bigint", "memoryUsed memoryRemaining diskUsed onHeapMemoryUsed offHeapMemoryUsed"
)
_RDD_PARTITION = {
    **_all("string", "blockName storageLevel"),
    **_all("bigint", "memoryUsed diskUsed"),
    "executors": "array<string>",
}

# Schema of a valid response body, by endpoint.
RESPONSE_BODIES = {
    "executors": _array_of_structs(
        {
            **_all("string", "id addTime"),
            **EXECUTOR_FLAGS,
            **EXECUTOR_NUMBERS,
            "memoryMetrics": _struct(EXECUTOR_MEMORY),
            "peakMemoryMetrics": _struct(EXECUTOR_PEAKS),
        }
    ),
    "rdds": _array_of_structs(
        {
            "id": "bigint",
            **_all("string", "name storageLevel"),
            **_all("bigint", "numPartitions numCachedPartitions memoryUsed diskUsed"),
            "dataDistribution": _array_of_structs(_RDD_DISTRIBUTION),
            "partitions": _array_of_structs(_RDD_PARTITION),
        }
    ),
    "hosts": _array_of_structs(
        {
            **_all("string", "hostname isDriverNode"),
            "sampleMs": "bigint",
            "cpuPercent": "double",
        }
    ),
    "statement": "array<array<string>>",
}
