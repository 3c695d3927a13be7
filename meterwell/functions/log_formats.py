"""Extract metadata from log file paths and parse log line headers."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterwell.functions.times import utc_timestamp

# Path globs by log type, for Spark driver and worker hosts. `*` matches within one path segment.
_DRIVER_LOG_TYPES = {
    "driver-log4j": "/platform/driver/logs/log4j-active.log",
    "driver-stdout": "/platform/driver/logs/stdout",
    "driver-stderr": "/platform/driver/logs/stderr",
    "spark-eventlog": "/platform/driver/eventlogs/*/eventlog",
    "driver-init-script-stdout": "/platform/init_scripts/*.stdout.log",
    "driver-init-script-stderr": "/platform/init_scripts/*.stderr.log",
}
_WORKER_LOG_TYPES = {
    "executor-stdout": "/platform/spark/work/app-*/*/stdout",
    "executor-stderr": "/platform/spark/work/app-*/*/stderr",
    "worker-init-script-stdout": "/platform/init_scripts/*.stdout.log",
    "worker-init-script-stderr": "/platform/init_scripts/*.stderr.log",
}


def has_log_type(name: str) -> Column:
    """Check whether `file_path` and `is_driver` match this log type. Supports data skipping."""
    path_glob = {**_DRIVER_LOG_TYPES, **_WORKER_LOG_TYPES}[name]
    host_filter = "is_driver" if name in _DRIVER_LOG_TYPES else "NOT is_driver"
    if "*" not in path_glob:
        return F.expr(f"{host_filter} AND file_path = '{path_glob}'")
    parts = path_glob.split("*")
    pattern = "[^/]+".join(map(re.escape, parts))
    return F.expr(
        rf"{host_filter} AND startswith(file_path, '{parts[0]}') AND file_path RLIKE r'\A{pattern}\z'"
    )


def log_type() -> Column:
    """Derive the log type from `file_path` and `is_driver`; null for unrecognized files."""
    names = [*_DRIVER_LOG_TYPES, *_WORKER_LOG_TYPES]
    return F.coalesce(*(F.when(has_log_type(name), name) for name in names))


def is_from_driver_host() -> Column:
    """Check whether `log_type` belongs to a Spark driver host."""
    return F.col("log_type").isin(*_DRIVER_LOG_TYPES)


def _extract_path_part(pattern: str, group_index: int) -> Column:
    return F.get(
        F.regexp_extract_all("file_path", F.lit(rf"\A{pattern}\z"), group_index), 0
    )


def extract_path_ids() -> dict[str, Column]:
    """Extract IDs from the path of a recognized log file. Missing IDs are null."""
    is_driver = F.col("is_driver")
    event_log_pattern = "/platform/driver/eventlogs/([^/]+)/eventlog"
    executor_log_pattern = "/platform/spark/work/(app-[^/]+)/([^/]+)/std(?:out|err)"
    script_log_pattern = (
        r"/platform/init_scripts/\d+_\d+_\d+_([^/]+)\.std(?:out|err)\.log"
    )
    return {
        "spark_context_id": F.when(is_driver, _extract_path_part(event_log_pattern, 1)),
        "app_id": F.when(~is_driver, _extract_path_part(executor_log_pattern, 1)),
        "executor_id": F.when(~is_driver, _extract_path_part(executor_log_pattern, 2)),
        "script_name": _extract_path_part(script_log_pattern, 1),
    }


@dataclass(frozen=True)
class LogLineFormat:
    """The format of the header at the start of a log line.

    Attributes:
        pattern: Regex that matches the header, including trailing whitespace.
        time_text: Regex replacement template that builds the timestamp string for `read_time`.
        level_group: Index of the capture group for the log level, if the format has one.
    """

    pattern: str
    time_text: str
    read_time: Callable[[Column], Column]
    level_group: int | None = None

    def begins(self, line: Column | str) -> Column:
        return F.rlike(line, F.lit(self.pattern))

    def header(self, line: Column | str) -> Column:
        """Extract the header of a line; empty if the line does not match this format."""
        return F.regexp_extract(line, self.pattern, 0)

    def time(self, header: Column) -> Column:
        """Parse the header's time as a UTC `timestamp_ntz`; null for an invalid date."""
        return F.when(
            header != "",
            self.read_time(F.regexp_replace(header, self.pattern, self.time_text)),
        )

    def level(self, header: Column) -> Column:
        if self.level_group is None:
            return F.lit(None).cast("string")
        return F.when(
            header != "", F.regexp_extract(header, self.pattern, self.level_group)
        )


# 2025-03-25T10:00:00.123+0100: message
ISO = LogLineFormat(
    r"\A(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}[+-]\d{4}):\s+",
    "$1",
    lambda text: utc_timestamp(F.unix_millis(text.try_cast("timestamp"))),
)
# Tue Apr 1 10:00:00 2025 message
C_TIME = LogLineFormat(
    r"\A[A-Za-z]+\s+([A-Za-z]+)\s+(\d+)\s+(\d{2}:\d{2}:\d{2})\s+(\d{4})\s+",
    "$1 $2 $4 $3 Z",
    lambda text: utc_timestamp(
        F.unix_millis(F.try_to_timestamp(text, F.lit("MMM d yyyy HH:mm:ss X")))
    ),
)
# 25/04/01 10:00:00 LEVEL message
LOG4J = LogLineFormat(
    r"\A(\d{2})/(\d{2})/(\d{2})\s+(\d{2}:\d{2}:\d{2})\s+([A-Za-z]+)\s+",
    "20$1-$2-$3 $4",
    lambda text: text.try_cast("timestamp_ntz"),
    level_group=5,
)

# Line format for each log type. Lines of other types are left unparsed.
LOG_LINE_FORMATS = {
    ("driver-stdout", "executor-stdout"): ISO,
    ("driver-stderr",): C_TIME,
    ("driver-log4j", "executor-stderr"): LOG4J,
}
