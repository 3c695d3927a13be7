"""List and read large directory trees of text files on the executors.

Spark's file readers keep an entry for every file on the driver. Here the listing is a DataFrame,
so it can be filtered and joined like any other and is never held in driver memory.
"""

from __future__ import annotations

import codecs
import io
import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterwell.operators.joins import lookup_large
from meterwell.sources import folders

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPLIT_BYTES = 4 * 2**20

_ENTRY_SCHEMA = "path string, is_file boolean, file_size long, changed_ms long"
_SPLIT_SCHEMA = "path string, changed_ms long, split_start long, lines_before long"
# Matches the hidden and temporary paths that Spark's built-in readers ignore.
_HIDDEN_PATH_PATTERN = re.compile(r"/(\.[^/]*|_[^/=]*|[^/]*\._COPYING_)(/|\Z)")


@dataclass(frozen=True)
class FileTree:
    """A directory tree that every executor can access through PyArrow."""

    spark: SparkSession
    system: FileSystem
    root: str

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> FileTree | None:
        """Return the tree rooted at `path`, or None if PyArrow cannot find that directory."""
        try:
            fs, root = FileSystem.from_uri(folders.get_qualified_uri(spark, path))
            is_directory = fs.get_file_info(root).type == FileType.Directory
        except (OSError, pa.ArrowException):
            return None
        return cls(spark, fs, root) if is_directory else None

    def files(self, levels: int) -> DataFrame:
        """List the `path`, `file_size` and `file_modification_time` of non-empty files.

        The listing is repartitioned across tasks after each of the first `levels` directory
        levels. Directories at the last of those levels are then listed recursively.
        """
        entries = self.spark.sparkContext.parallelize(
            [(self.root, False, None, None)], 1
        )
        for _ in range(levels):
            entries = entries.flatMap(
                partial(_expand_entry, self.system, False)
            ).repartition(self._tasks)
        all_entries = entries.flatMap(partial(_expand_entry, self.system, True))
        return (
            self.spark.createDataFrame(all_entries, _ENTRY_SCHEMA, verifySchema=False)
            .filter("is_file AND file_size > 0")
            .withColumn("file_modification_time", F.timestamp_millis("changed_ms"))
            .drop("is_file", "changed_ms")
        )

    def lines(self, files: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
        """Read uncompressed `files` as `path`, `changed_ms`, `line_index` (1-based) and `line`.

        Large files are split and read in parallel. Computing each split's line offset requires a
        second read, which is skipped for single-split files.
        """
        splits = files.selectExpr(
            "path",
            "file_size",
            "unix_millis(file_modification_time) AS changed_ms",
            f"explode(sequence(0L, file_size - 1, {split_bytes}L)) AS split_start",
        )
        large_file_splits = splits.filter(F.col("file_size") > split_bytes).withColumn(
            "earlier", F.lit(0)
        )
        file_window = Window.partitionBy("path").orderBy("split_start")
        line_offsets = (
            self._read(large_file_splits, split_bytes)
            .selectExpr("path", "split_start", "size(lines) AS own")
            .withColumn("earlier", F.sum("own").over(file_window) - F.col("own"))
        )
        return (
            self._read(
                lookup_large(splits, line_offsets, ["path", "split_start"]), split_bytes
            )
            .selectExpr(
                "path", "changed_ms", "lines_before", "posexplode(lines) AS (at, line)"
            )
            .selectExpr(
                "path", "changed_ms", "lines_before + at + 1 AS line_index", "line"
            )
        )

    @property
    def _tasks(self) -> int:
        return 2 * self.spark.sparkContext.defaultParallelism

    def _read(self, splits: DataFrame, split_bytes: int) -> DataFrame:
        return (
            splits.selectExpr(
                "path", "changed_ms", "split_start", "nvl(earlier, 0L) lines_before"
            )
            .repartition(self._tasks, "path", "split_start")
            .mapInArrow(
                partial(_read_split_batches, self.system, split_bytes),
                f"{_SPLIT_SCHEMA}, lines array<binary>",
            )
            .withColumn("lines", F.col("lines").cast("array<string>"))
        )


def _expand_entry(system: FileSystem, recursive: bool, entry: tuple) -> Iterator[tuple]:
    """Yield a file entry unchanged, or the non-hidden entries under a directory."""
    path, is_file, *_ = entry
    if is_file:
        yield entry
        return
    for info in system.get_file_info(
        FileSelector(path, allow_not_found=True, recursive=recursive)
    ):
        if _HIDDEN_PATH_PATTERN.search(info.path, len(path.rstrip("/"))):
            continue
        if info.is_file:
            yield info.path, True, info.size, info.mtime_ns // 1_000_000
        elif info.type == FileType.Directory:
            yield info.path, False, None, None


def _read_split_batches(
    system: FileSystem, split_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add each split's `lines`, flushing when the buffer reaches `split_bytes` or a batch ends."""
    for batch in batches:
        buffer, buffered_bytes = [], 0
        splits = zip(batch["path"].to_pylist(), batch["split_start"].to_pylist())
        for splits_read, (path, start) in enumerate(splits, start=1):
            buffer.append(
                _read_lines_in_range(system, path, start, start + split_bytes)
            )
            buffered_bytes += sum(map(len, buffer[-1])) + len(buffer[-1])
            if buffered_bytes >= split_bytes or splits_read == len(batch):
                lines = pa.array(buffer, pa.list_(pa.binary()))
                yield batch[splits_read - len(buffer) : splits_read].append_column(
                    "lines", lines
                )
                buffer, buffered_bytes = [], 0


def _read_lines_in_range(
    system: FileSystem, path: str, start: int, end: int
) -> list[bytes]:
    """Read the complete lines that begin in the byte range `[start, end)` of a file."""
    with io.BufferedReader(system.open_input_file(path)) as file:
        if start:
            file.seek(start - 1)
            file.readline(end - start + 1)
        data = file.read(end - file.tell())
        if not data:
            return []
        if not data.endswith(b"\n"):
            data += file.readline()
    if not start:
        data = data.removeprefix(codecs.BOM_UTF8)
    return data.removesuffix(b"\n").split(b"\n") if data else []
