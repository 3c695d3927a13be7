"""Log reports: collected file inventory, Spark event log fields and errors from failed runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwell.functions.log_formats import (
    LOG4J,
    has_log_type,
    log_type,
    extract_path_ids,
)
from meterwell.functions.strict_json import parse_strictly, prefix_json_strings
from meterwell.functions.times import (
    MINUTE_MS,
    SECOND_MS,
    epoch_ms,
    floor_to,
    utc_timestamp,
)
from meterwell.operators.ranges import count_points_in_ranges
from meterwell.operators.snapshots import deduplicate_by_key
from meterwell.plans.job_runs.runs import RUN_KEY, newest_runs
from meterwell.plans.logs.records import FILE_KEY, LINE_KEY
from meterwell.sources.tables import read_table, read_tables

# Fields extracted from a Spark listener event, with the prefix added by `prefix_json_strings`.
# All are read as strings, so a type mismatch nulls that field instead of failing the whole line.
_LISTENER_EVENT_SCHEMA = """struct<
    `'Event`: string, `'App Name`: string, `'Job ID`: string,
    `'Stage Info`: string, `'Task Info`: string>"""
_LISTENER_NAMES = {"event_name": "event.`'Event`", "app_name": "event.`'App Name`"}
_LISTENER_IDS = {
    "spark_job_id": "event.`'Job ID`",
    "stage_id": """from_json(event.`'Stage Info`, "`'Stage ID` string").`'Stage ID`""",
    "task_id": """from_json(event.`'Task Info`, "`'Task ID` string").`'Task ID`""",
}


def log_source_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each collected file with its log type, path ids, and missing and duplicate line counts.

    Line numbers are dense, so distinct lines are counted with 64-bit bitmaps, not individually.
    """
    files = (
        read_table(spark, data_dir, "log_lines")
        .groupBy(*FILE_KEY, "is_driver", F.shiftright("line_no", 6))
        .agg(
            F.expr("bit_or(shiftleft(1L, int(line_no & 63))) AS seen"),
            F.count("*").alias("deliveries"),
            F.min("line_no").alias("first_line"),
            F.max("line_no").alias("last_line"),
            F.max("collected_at").alias("collected_at"),
        )
        .groupBy(*FILE_KEY, "is_driver")
        .agg(
            F.sum(F.bit_count("seen")).alias("line_count"),
            F.sum("deliveries").alias("deliveries"),
            F.expr("max(last_line) - min(first_line) + 1 AS span"),
            F.max("collected_at").alias("last_collected_at"),
        )
    )
    path_ids = extract_path_ids()
    return files.withColumns({"log_type": log_type(), **path_ids}).selectExpr(
        *FILE_KEY,
        "is_driver",
        "log_type",
        *path_ids,
        "line_count",
        "deliveries - line_count AS repeated_lines",
        "span - line_count AS missing_lines",
        "last_collected_at",
    )


def listener_events(lines: DataFrame) -> DataFrame:
    """Return deduplicated Spark event log lines, with parsed fields in place of the raw text."""
    events = (
        lines.filter(has_log_type("spark-eventlog"))
        .withColumn(
            "event", parse_strictly(prefix_json_strings("line"), _LISTENER_EVENT_SCHEMA)
        )
        .selectExpr(
            "* EXCEPT (line, event)",
            "event IS NOT NULL AS parsed",
            *(
                f"""CASE left({value}, 1) WHEN "'" THEN substr({value}, 2)
                    WHEN '[' THEN NULL WHEN '{{' THEN NULL ELSE {value} END AS {name}"""
                for name, value in _LISTENER_NAMES.items()
            ),
            *(
                f"try_cast({value} AS bigint) AS {name}"
                for name, value in _LISTENER_IDS.items()
            ),
        )
    )
    return deduplicate_by_key(events, LINE_KEY).withColumn(
        "spark_context_id", extract_path_ids()["spark_context_id"]
    )


def spark_event_log_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event name and context, job, stage and task ids for each Spark event log line.

    Lines that are not a single complete JSON object are kept with `parsed` set to false.
    """
    return listener_events(read_table(spark, data_dir, "log_lines")).select(
        *LINE_KEY,
        "spark_context_id",
        "parsed",
        "event_name",
        "app_name",
        *_LISTENER_IDS,
    )


def extract_log_errors(lines: DataFrame) -> DataFrame:
    """Return `LINE_KEY`, `log_time` and `message` for each driver or executor log4j ERROR line."""
    level = F.regexp_extract("line", LOG4J.pattern, LOG4J.level_group)
    errors = lines.filter(
        has_log_type("driver-log4j") | has_log_type("executor-stderr")
    ).filter(F.upper(level) == "ERROR")
    return (
        deduplicate_by_key(errors, LINE_KEY)
        .withColumn("header", LOG4J.header("line"))
        .select(
            *LINE_KEY,
            LOG4J.time(F.col("header")).alias("log_time"),
            F.expr("substr(line, length(header) + 1) AS message"),
        )
    )


def failed_run_log_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the error count and first error on each unsuccessful run's clusters during the run."""
    snapshots, lines = read_tables(spark, data_dir, "job_runs", "log_lines")
    clusters_expr = (
        "array_distinct(array_append(coalesce(tasks.cluster_id, array()), cluster_id))"
    )
    failed_runs = newest_runs(
        snapshots.withColumn("clusters", F.expr(clusters_expr))
    ).filter("state = 'TERMINATED' AND termination_code != 'SUCCESS'")
    run_intervals = failed_runs.select(
        F.explode("clusters").alias("cluster_id"),
        F.struct(*RUN_KEY).alias("owner"),
        floor_to("start_ms", SECOND_MS).alias("low"),
        F.col("end_ms").alias("high"),
    )
    errors = extract_log_errors(lines).select(
        "cluster_id",
        epoch_ms("log_time").alias("at"),
        F.struct(*LINE_KEY, "message").alias("detail"),
    )
    error_counts = count_points_in_ranges(
        run_intervals, errors, ["cluster_id"], block_width=10 * MINUTE_MS
    )
    return failed_runs.join(
        error_counts.select("owner.*", "points", "first"), list(RUN_KEY), "left"
    ).select(
        *RUN_KEY,
        "job_id",
        "termination_code",
        F.zeroifnull("points").alias("errors"),
        utc_timestamp("first.at").alias("first_error_time"),
        F.col("first.detail.message").alias("first_error_message"),
    )
