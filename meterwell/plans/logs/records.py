"""Parse raw log lines into typed records, merging stack traces into their parent record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwell.functions.log_formats import (
    LOG_LINE_FORMATS,
    LOG4J,
    has_log_type,
    log_type,
)
from meterwell.functions.times import floor_to
from meterwell.operators.ordered import greatest, running
from meterwell.operators.snapshots import deduplicate_by_key

FILE_KEY = ("cluster_id", "hostname", "file_path")
LINE_KEY = (*FILE_KEY, "line_no")

# Number of lines per file block. Each block is sorted by a single task.
BLOCK_LINES = 2048


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate lines by `LINE_KEY` and replace null text with an empty string."""
    return deduplicate_by_key(lines, LINE_KEY).withColumn(
        "line", F.expr("coalesce(line, '')")
    )


def merge_continuation_lines(
    lines: DataFrame, block_size: int = BLOCK_LINES, file: Sequence[str] = FILE_KEY
) -> DataFrame:
    """Append each line without a log4j header to the file's nearest earlier line that has one.

    Returns the columns of each record's first line, with the full text in `line`, and `line_count`.
    Lines before a file's first header remain separate records, and duplicates are removed.

    The first shuffle groups lines by block, deduplicates them and concatenates them into partial
    records, one per record and block. The second merges those partial records across blocks.
    """
    lines = lines.withColumns(
        {"block": floor_to("line_no", block_size), "line": F.expr("coalesce(line, '')")}
    )
    line_columns = [name for name in lines.columns if name not in (*file, "block")]
    blocks = lines.groupBy(*file, "block").agg(
        F.collect_set(F.struct(*line_columns)).alias("lines")
    )
    record_lines = running(
        blocks.select(*file, "block", F.inline("lines")),
        {"record_no": greatest(F.when(LOG4J.begins("line"), F.col("line_no")))},
        keys=file,
        order=["line_no"],
        block=F.col("block"),
        summarised_from=lines,
    ).withColumns(
        {"record_no": F.coalesce("record_no", "line_no"), "line_count": F.lit(1)}
    )

    def merge_parts(parts: DataFrame, *keys: str) -> DataFrame:
        other_columns = [
            name for name in line_columns if name not in ("line_no", "line")
        ]
        sorted_parts = F.sort_array(
            F.collect_list(F.struct("line_no", "line", *other_columns))
        )
        return (
            parts.groupBy(*file, *keys)
            .agg(sorted_parts.alias("pieces"), F.sum("line_count").alias("line_count"))
            .selectExpr(
                *file,
                "record_no",
                *(
                    f"pieces[0].{name} AS {name}"
                    for name in ("line_no", *other_columns)
                ),
                r"array_join(pieces.line, '\n') AS line",
                "line_count",
            )
        )

    return merge_parts(
        merge_parts(record_lines, "block", "record_no"), "record_no"
    ).drop("record_no")


def parse_headers(records: DataFrame, any_form: bool = False) -> DataFrame:
    """Parse `line` into `log_time`, `level` and `message` using the format for its `log_type`.

    A line that does not match keeps its full text as the message. With `any_form`, the format is
    detected per line, regardless of the file's log type.
    """
    formats = [
        (fmt.begins("line") if any_form else F.col("log_type").isin(*log_types), fmt)
        for log_types, fmt in LOG_LINE_FORMATS.items()
    ]
    header = F.col("header")
    matched_header = F.coalesce(
        *(F.when(cond, fmt.header("line")) for cond, fmt in formats), F.lit("")
    )
    return (
        records.withColumn("header", matched_header)
        .withColumns(
            {
                "log_time": F.coalesce(
                    *(F.when(cond, fmt.time(header)) for cond, fmt in formats)
                ),
                "level": F.coalesce(
                    *(F.when(cond, fmt.level(header)) for cond, fmt in formats)
                ),
                "message": F.expr("substr(line, length(header) + 1)"),
            }
        )
        .drop("header", "line")
    )


def log_records(lines: DataFrame, file: Sequence[str] = FILE_KEY) -> DataFrame:
    """The typed records of all files that have a log type. Only `driver-log4j` joins lines."""
    is_multiline = has_log_type("driver-log4j")
    select_exprs = [
        *file,
        "line_no",
        "workspace_id",
        "collected_at",
        "coalesce(line, '') AS line",
    ]
    merged_records = merge_continuation_lines(
        lines.filter(is_multiline).selectExpr(*select_exprs), file=file
    )
    single_line_records = (
        deduplicate_by_key(lines.filter(~is_multiline), [*file, "line_no"])
        .withColumn("log_type", log_type())
        .selectExpr(*select_exprs, "1L AS line_count", "log_type")
        .filter("log_type IS NOT NULL")
    )
    return parse_headers(
        single_line_records.unionByName(
            merged_records.withColumn("log_type", F.lit("driver-log4j"))
        )
    )
