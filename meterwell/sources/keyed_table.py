"""Upserts on plain Parquet.

Each numbered load writes only its changed rows to a new segment directory, which becomes visible
once Spark commits it. Reads resolve each key to the row from its latest load (merge-on-read). A
load therefore never rewrites the table, and a failure at any point leaves earlier loads intact.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructType

from meterwell.operators.joins import build_pushdown_filter, null_safe_semi_join
from meterwell.operators.snapshots import first_per_key
from meterwell.sources import folders
from meterwell.sources.store import Store

_SEGMENT_NAME_PATTERN = re.compile(
    r"(?:changes|merged(?P<level>\d+)_(?P<first>-?\d+))_(?P<last>-?\d+)"
)
_IS_KEY = "is_key"


class _Segment(NamedTuple):
    """A directory containing loads `first` through `last`, compacted `level` times."""

    last: int
    level: int
    first: int

    @property
    def name(self) -> str:
        prefix = f"merged{self.level}_{self.first}" if self.level else "changes"
        return f"{prefix}_{self.last}"


def _live_parts(
    spark: SparkSession, path: str, before: int | None = None
) -> list[_Segment]:
    """Return the committed segments that make up a table, oldest first."""
    matches = filter(
        None,
        map(_SEGMENT_NAME_PATTERN.fullmatch, folders.list_child_names(spark, path)),
    )
    segments = (
        _Segment(
            int(match["last"]),
            int(match["level"] or 0),
            int(match["first"] or match["last"]),
        )
        for match in matches
    )
    live_segments = []
    for segment in sorted(segments, reverse=True):
        is_needed = before is None or segment.last < before
        if is_needed and folders.is_committed(spark, f"{path}/{segment.name}"):
            live_segments.append(segment)
            before = segment.first
    return live_segments[::-1]


class KeyedTable:
    """A table in a store with one current row per key. Key comparisons are null-safe.

    `time_key` names a non-null date or numeric key column that increases over time. Lookups use it
    to skip files with no matching values. When a level has more than `compact_after` segments, only
    those segments are compacted into one at the next level. This keeps the number of directories
    per read small and write amplification logarithmic in the number of loads.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        schema: StructType,
        keys: Sequence[str],
        time_key: str | None = None,
        compact_after: int = 32,
    ) -> None:
        self.spark = store.spark
        self.path = store.path(name)
        self.columns = schema.fieldNames()
        self.keys = list(keys)
        self.time_key = time_key
        self.compact_after = compact_after
        self._stored_schema = (
            StructType(list(schema))
            .add("_load", LongType())
            .add("_removed", BooleanType())
        )

    @classmethod
    def open(cls, store: Store, name: str) -> KeyedTable | None:
        """Open a table using its stored schema and keys. Return None if it is not a keyed table."""
        segments = _live_parts(store.spark, store.path(name))
        if not segments:
            return None
        fields = [
            field
            for field in store.read(f"{name}/{segments[-1].name}").schema
            if field.metadata
        ]
        keys = [field.name for field in fields if field.metadata[_IS_KEY]]
        return cls(store, name, StructType(fields), keys)

    def last_load(self) -> int | None:
        """Return the ID of the latest committed load, or None if there is none."""
        return max((segment.last for segment in self._live_parts()), default=None)

    def has_applied(self, load_id: int) -> bool:
        last_load_id = self.last_load()
        return last_load_id is not None and load_id <= last_load_id

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current rows, or the snapshot preceding the load ID `before`."""
        return self._current(self._live_parts(before))

    def matching(
        self,
        probe_df: DataFrame,
        keys: Sequence[str] | None = None,
        before: int | None = None,
    ) -> DataFrame:
        """Like `read`, but return only rows that match `probe_df` on the full or partial key."""
        return self._current(self._live_parts(before), probe_df, keys or self.keys)

    def changes(self, load_id: int) -> DataFrame:
        """Return the rows inserted or updated by the given load."""
        return self._current([_Segment(load_id, 0, load_id)])

    def upsert(self, load_id: int, df: DataFrame, remove: Column | None = None) -> None:
        """Upsert `df`, which must have one row per key. Rows matching `remove` delete their key.

        Load IDs must be increasing. A load that has already been applied is skipped.
        """
        segments = self._live_parts()
        if segments and load_id <= segments[-1].last:
            return
        segments.append(_Segment(load_id, 0, load_id))
        self._write(
            df.withColumn("_removed", F.lit(remove is not None and remove)),
            segments[-1],
        )
        self._compact(segments)

    def upsert_best(
        self,
        load_id: int,
        df: DataFrame,
        least: Sequence[str] = (),
        greatest: Sequence[str] = (),
    ) -> None:
        """Upsert the top-ranked row for each key if it outranks the stored row.

        Rows are ranked by the `least` columns ascending, then the `greatest` columns descending.
        """
        candidates = df.withColumn("_new", F.lit(True))
        if self.last_load() is not None:
            existing = self.matching(df).selectExpr(
                *self.keys, *least, *greatest, "false AS _new"
            )
            candidates = candidates.unionByName(existing, allowMissingColumns=True)
        order_by = [*least, *map(F.desc, greatest), "_new"]
        self.upsert(
            load_id, first_per_key(candidates, self.keys, order_by).filter("_new")
        )

    def _live_parts(self, before: int | None = None) -> list[_Segment]:
        return _live_parts(self.spark, self.path, before)

    def _compact(self, segments: Sequence[_Segment]) -> None:
        newest = segments[-1]
        to_compact = list(
            takewhile(lambda segment: segment.level <= newest.level, reversed(segments))
        )
        if len(to_compact) > self.compact_after:
            older_segments = segments[: -len(to_compact)]
            compacted = _Segment(newest.last, newest.level + 1, to_compact[-1].first)
            latest_df = self._latest(to_compact)
            # Retain tombstones as long as an older segment may still contain their keys.
            self._write(
                latest_df if older_segments else latest_df.filter("NOT _removed"),
                compacted,
            )
            self._compact([*older_segments, compacted])

    def _latest(
        self,
        segments: Sequence[_Segment],
        probe_df: DataFrame | None = None,
        probe_keys: Sequence[str] = (),
    ) -> DataFrame:
        paths = [f"{self.path}/{segment.name}" for segment in segments]
        versions = self.spark.read.schema(self._stored_schema).parquet(*paths)
        if not paths:
            versions = versions.limit(0)
        elif probe_df is not None:
            if self.time_key in probe_keys:
                versions = versions.filter(
                    build_pushdown_filter(probe_df, self.time_key)
                )
            versions = null_safe_semi_join(versions, probe_df, probe_keys)
        if len(paths) > 1:
            versions = first_per_key(versions, self.keys, [F.desc("_load")])
        return versions

    def _current(
        self, segments: Sequence[_Segment], *probe_args: DataFrame | Sequence[str]
    ) -> DataFrame:
        return (
            self._latest(segments, *probe_args)
            .filter("NOT _removed")
            .drop("_load", "_removed")
        )

    def _write(self, df: DataFrame, segment: _Segment) -> None:
        if segment.level and self.time_key:
            df = df.sortWithinPartitions(self.time_key)
        annotated_cols = (
            F.col(name).alias(name, metadata={_IS_KEY: name in self.keys})
            for name in self.columns
        )
        (
            df.select(
                *annotated_cols,
                F.lit(segment.last).cast("long").alias("_load"),
                "_removed",
            )
            .write.mode("overwrite")
            .options(**folders.SUCCESS_MARKER_OPTIONS)
            .parquet(f"{self.path}/{segment.name}")
        )
