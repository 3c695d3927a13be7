"""Streaming job for cluster log lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwell.functions.log_formats import LOG4J, has_log_type
from meterwell.functions.times import floor_to
from meterwell.operators.joins import lookup
from meterwell.plans.logs.records import (
    FILE_KEY,
    LINE_KEY,
    merge_continuation_lines,
    parse_headers,
)
from meterwell.session import checkpoint_dataframe
from meterwell.streaming.runner import FIRST_SEEN_COLUMN, TriggerConfig, StreamingJob

LIVE_LINES = "live_log4j_lines"

_SEEN_FILE_KEY = [*FILE_KEY, FIRST_SEEN_COLUMN]
# Each file is split into chunks of this many lines, with one header index row per chunk.
_LINES_PER_CHUNK = 256


def stream_driver_log_records(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Stream Spark driver log4j files into multiline records that keep stack traces together.

    A record is written as soon as its first line arrives and is upserted as more lines follow.
    Lines may arrive out of order. Each micro-batch reprocesses the affected files from a header
    before their earliest new line. For in-order input, that covers only the open record, whose
    lines are stored in the header index. For late lines, the index lists the batches to reread.
    """
    stream = StreamingJob("driver_log_records", spark, data_dir, store_dir, trigger)
    store = stream.store
    lines = (
        stream.read("log_lines")
        .filter(has_log_type("driver-log4j"))
        .select(
            *LINE_KEY, "workspace_id", "line", LOG4J.begins("line").alias("is_header")
        )
    )
    record_template = _parse_log4j_records(
        lines.drop("is_header").withColumn("line_count", F.expr("1L"))
    )
    records_table = stream.table("live_log4j_records", record_template.schema, LINE_KEY)
    index_template = _aggregate_chunks(_to_chunk_index_rows(lines, 0), FILE_KEY)
    header_index = stream.table_by_arrival(
        "live_log4j_headers", index_template.schema, [*FILE_KEY, "stretch"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.replace(
            f"{LIVE_LINES}/batch={batch_id}", batch_df.drop(FIRST_SEEN_COLUMN)
        )
        chunks = checkpoint_dataframe(
            _get_chunks_from_restart(
                header_index.matching(batch_df, _SEEN_FILE_KEY, batch_id), batch_df
            )
        )
        header_index.upsert(
            batch_id,
            _aggregate_chunks(
                _to_chunk_index_rows(batch_df, batch_id).unionByName(chunks, True)
            ),
        )

        chunks_to_reread = chunks.filter(
            "last_header > restart_at OR restart_at IS NULL"
        )
        batch_ids = {
            batch_id,
            *chunks_to_reread.agg(_collect_array_union("batches")).first()[0],
        }
        reader = spark.read.schema(lines.schema).option(
            "basePath", store.path(LIVE_LINES)
        )
        stored_lines = reader.parquet(
            *(store.path(f"{LIVE_LINES}/batch={stored_id}") for stored_id in batch_ids)
        )
        open_lines = chunks.selectExpr(*FILE_KEY, "inline(open_lines)", "-1 AS batch")
        affected_lines = checkpoint_dataframe(
            _get_lines_to_reprocess(
                stored_lines.unionByName(open_lines), chunks, batch_id
            )
        )
        rebuilt_records = _parse_log4j_records(
            merge_continuation_lines(
                affected_lines.select(*LINE_KEY, "workspace_id", "line")
            )
        )
        # An orphan line at the start of a file is no longer its own record once its header arrives.
        orphan_lines = affected_lines.filter(
            f"may_have_stood_alone AND batch < {batch_id}"
        )
        changes = rebuilt_records.join(
            orphan_lines.select(*LINE_KEY).distinct(), list(LINE_KEY), "full"
        )
        records_table.upsert(batch_id, changes, remove=F.col("line_count").isNull())

    stream.run_by_key(lines, FILE_KEY, process_batch)
    return records_table.read().select(
        "cluster_id",
        "hostname",
        "line_no",
        "log_time",
        "level",
        "message",
        "line_count",
    )


def _parse_log4j_records(records: DataFrame) -> DataFrame:
    return parse_headers(records.withColumn("log_type", F.lit("driver-log4j")))


def _to_chunk_index_rows(lines: DataFrame, batch_id: int) -> DataFrame:
    """Add the header index columns to each log line."""
    return lines.withColumns(
        {
            "stretch": floor_to("line_no", _LINES_PER_CHUNK),
            "last_header": F.expr("IF(is_header, line_no, NULL)"),
            "open_lines": F.expr(
                "array(struct(line_no, workspace_id, line, is_header))"
            ),
            "batches": F.expr(f"array({batch_id}L)"),
        }
    )


def _collect_array_union(array_column: str) -> Column:
    return F.array_distinct(F.flatten(F.collect_set(array_column)))


def _aggregate_chunks(
    index_rows: DataFrame, file_key: Sequence[str] = _SEEN_FILE_KEY
) -> DataFrame:
    """Return each chunk's last header, its lines from that header on, and its source batch IDs."""
    is_open = "line -> last_header IS NULL OR line.line_no >= last_header"
    return (
        index_rows.groupBy(*file_key, "stretch")
        .agg(
            F.max("last_header").alias("last_header"),
            *(
                _collect_array_union(name).alias(name)
                for name in ("open_lines", "batches")
            ),
        )
        .withColumn("open_lines", F.expr(f"filter(open_lines, {is_open})"))
    )


def _get_chunks_from_restart(chunks: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return each file's chunks from `restart_at`, the last indexed header before its new lines.

    If there is no such header, all of the file's chunks are returned.
    """
    first_new_lines = batch_df.groupBy(*FILE_KEY).agg(
        F.min("line_no").alias("first_new")
    )
    restart_points = (
        lookup(chunks, first_new_lines, FILE_KEY, "inner")
        .groupBy(*FILE_KEY)
        .agg(
            F.expr(
                "max(last_header) FILTER (WHERE last_header < first_new) AS restart_at"
            )
        )
    )
    is_needed = f"restart_at IS NULL OR stretch + {_LINES_PER_CHUNK} > restart_at"
    return lookup(chunks, restart_points, FILE_KEY, "inner").filter(is_needed)


def _get_lines_to_reprocess(
    lines: DataFrame, chunks: DataFrame, batch_id: int
) -> DataFrame:
    restart_points = chunks.selectExpr(
        *FILE_KEY, "restart_at", "true AS is_touched"
    ).distinct()
    return (
        lookup(lines, restart_points, FILE_KEY)
        .filter(
            f"batch = {batch_id} OR is_touched AND (restart_at IS NULL OR line_no >= restart_at)"
        )
        .withColumn(
            "may_have_stood_alone",
            F.expr("restart_at IS NULL AND is_header IS NOT TRUE"),
        )
    )
