"""Incremental file processing, so batch jobs can skip files with no new data.

Each reader keeps a tracking table with one row per file. Filters built from it are applied to the
file listing, so excluded files are never opened.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwell.functions.times import epoch_ms, datetime_to_epoch_ms
from meterwell.operators.joins import null_safe_anti_join
from meterwell.session import checkpoint_dataframe
from meterwell.settings import Collection
from meterwell.sources.keyed_table import KeyedTable
from meterwell.sources.store import Store
from meterwell.sources.tables import read_table, table_path

PROCESSED_FILES = "read_files"

_FILE_ID = "xxhash64(_metadata.file_path)"
_FILE_VERSION_COLUMNS = ["id", "file_size", "file_modification_time"]
_MATCH_NO_FILES = "false"


def _build_file_filter(files: DataFrame) -> str:
    ids = ", ".join(f"{row.id}L" for row in files.select("id").collect())
    return f"{_FILE_ID} IN ({ids})" if ids else _MATCH_NO_FILES


class _FileTracker:
    """Track which files under `path` are new or modified since a reader last processed them."""

    def __init__(self, store: Store, reader: str, path: str) -> None:
        listing = store.spark.read.load(path, "binaryFile", recursiveFileLookup=True)
        self.unread = listing.selectExpr(
            f"{_FILE_ID} AS id",
            *(f"_metadata.{name}" for name in _FILE_VERSION_COLUMNS[1:]),
            "bigint(NULL) AS last_ms",
        ).coalesce(store.spark.sparkContext.defaultParallelism)
        self.table = KeyedTable(
            store, f"{PROCESSED_FILES}/{reader}", self.unread.schema, ["id"]
        )
        self.is_unread, self._loads = "true", self.table.last_load() or 0
        if self._loads:
            self.unread = checkpoint_dataframe(
                null_safe_anti_join(
                    self.unread, self.table.read(), _FILE_VERSION_COLUMNS
                )
            )
            self.is_unread = _build_file_filter(self.unread)

    def enter(self, files: DataFrame) -> None:
        if self.is_unread != _MATCH_NO_FILES:
            self.table.upsert(self._loads + 1, files)


@contextmanager
def unread_files(store: Store, reader: str, path: str) -> Iterator[Column]:
    """Yield a filter that limits a scan of `path` to files that are new to `reader` or modified.

    The files are marked as processed when the block exits without an error. Create the scan inside
    the block, or it may miss some of them.
    """
    tracker = _FileTracker(store, reader, path)
    yield F.expr(tracker.is_unread)
    tracker.enter(tracker.unread)


@contextmanager
def unread_among(store: Store, reader: str, files: DataFrame) -> Iterator[DataFrame]:
    """Like `unread_files`, but for a `FileTree` listing, without collecting it to the driver."""
    files = files.selectExpr("xxhash64(path) AS id", "*", "bigint(NULL) AS last_ms")
    tracking_table = KeyedTable(
        store, f"{PROCESSED_FILES}/{reader}", files.drop("path").schema, ["id"]
    )
    last_load_id = tracking_table.last_load() or 0
    unread_df = checkpoint_dataframe(
        null_safe_anti_join(files, tracking_table.read(), _FILE_VERSION_COLUMNS)
    )
    yield unread_df
    if not unread_df.isEmpty():
        tracking_table.upsert(last_load_id + 1, unread_df)


@contextmanager
def unread_rows(
    store: Store, reader: str, data_dir: str, table: str
) -> Iterator[DataFrame]:
    """Yield the rows from a source table's new or modified files. See `unread_files`."""
    with unread_files(store, reader, table_path(data_dir, table)) as is_unread:
        yield read_table(store.spark, data_dir, table).filter(is_unread)


def read_recent_snapshots(
    store: Store, reader: str, data_dir: str, table: str, collection: Collection
) -> DataFrame:
    """Read a polled table, skipping files whose poll, start and end times all precede the lookback.

    Spark cannot push `timestamp_ntz` filters down to Parquet, so the tracking table records the
    maximum timestamp of each file.
    """
    if collection.horizon is None:
        return read_table(store.spark, data_dir, table)
    tracker = _FileTracker(store, f"{reader}-{table}", table_path(data_dir, table))
    snapshots = read_table(store.spark, data_dir, table)
    time_cols = [
        epoch_ms("polled_at"),
        *(name for name in snapshots.columns if name.endswith("_ms")),
    ]
    max_timestamps = (
        snapshots.filter(tracker.is_unread)
        .groupBy(F.expr(_FILE_ID).alias("id"))
        .agg(F.max(F.array_max(F.array(*time_cols))).alias("last_ms"))
    )
    tracker.enter(tracker.unread.drop("last_ms").join(max_timestamps, "id", "left"))
    recent_files = tracker.table.read().filter(
        F.col("last_ms") >= datetime_to_epoch_ms(collection.horizon)
    )
    return snapshots.filter(_build_file_filter(recent_files))
