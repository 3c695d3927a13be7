"""Storage for the Parquet tables that the jobs write. Every write is safe to retry."""

from __future__ import annotations

import secrets
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterwell.operators.joins import null_safe_anti_join
from meterwell.session import checkpoint_dataframe, new_work_dir
from meterwell.sources import folders

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_ATTEMPT_SETTING = "mapreduce.job.application.attempt.id"


class Store:
    """Named tables under one root directory. Each table supports a single writer at a time.

    If no root is given, a new directory under the cluster's shared directory is used. Write
    methods return the updated table.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_work_dir(spark)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        return folders.exists(self.spark, self.path(name))

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a stored table. If a schema is given, a missing table is read as empty."""
        if schema is None:
            return self.spark.read.option("mergeSchema", True).parquet(self.path(name))
        paths = [self.path(name)] if self.exists(name) else []
        return self.spark.read.schema(schema).parquet(*paths)

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite the entire table with `rows`."""
        rows.write.mode("overwrite").parquet(self.path(name))
        return self._read_like(name, rows)

    def append(self, name: str, rows: DataFrame, *partition_by: str) -> DataFrame:
        _build_writer(rows, partition_by).mode("append").parquet(self.path(name))
        return self._read_like(name, rows)

    def append_new(
        self,
        name: str,
        rows: DataFrame,
        keys: Sequence[str],
        day: str | None = None,
        prune_fn: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Append the rows whose key is not already in the table.

        If the date column `day` is given, the table is partitioned by it and only the dates in
        `rows` are scanned, so the cost does not grow with the table's history. If the key does not
        determine the date, pass `prune_fn(table, rows)` to select the stored rows to check against.
        """
        if self.exists(name):
            existing = self._read_like(name, rows)
            if day:
                rows = checkpoint_dataframe(rows)
                existing = (
                    prune_fn(existing, rows)
                    if prune_fn
                    else prune_to_matching_days(existing, rows, day)
                )
            rows = null_safe_anti_join(rows, existing, keys)
        return self.append(name, rows, *filter(None, [day]))

    def replace_partitions(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str],
        old_partitions: Collection[tuple],
    ) -> DataFrame:
        """Overwrite the partitions present in `rows` and truncate the remaining `old_partitions`.

        Old files are kept until all new ones are written. `rows` may be read from the table itself.
        """
        rows = checkpoint_dataframe(rows)
        writer = _build_writer(rows, partition_by).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").parquet(self.path(name))
        for stale_partition in set(old_partitions) - get_partition_values(
            rows, partition_by
        ):
            path_parts = (
                f"{key}={value or _NULL_PARTITION}"
                for key, value in zip(partition_by, stale_partition)
            )
            self.replace(
                "/".join([name, *path_parts]), rows.drop(*partition_by).limit(0)
            )
        return self._read_like(name, rows)

    def replace_days(
        self,
        name: str,
        rows: DataFrame,
        day: str,
        replace_where: Column,
        retain_fn: Callable[[DataFrame], DataFrame] | None = None,
        single_day: bool = False,
    ) -> DataFrame:
        """Overwrite selected partitions of a table partitioned by the date column `day`.

        Args:
            replace_where: A predicate on `day` that all `rows` satisfy. Other days are untouched.
            retain_fn: Selects the existing rows to preserve from the overwritten partitions.
            single_day: Whether all rows share one date, so they can be written without a shuffle.
        """
        existing = (
            self._read_like(name, rows).filter(replace_where)
            if self.exists(name)
            else None
        )
        existing_days = (
            set() if existing is None else get_partition_values(existing, [day])
        )
        if existing_days:
            rows = rows.unionByName(retain_fn(existing)) if retain_fn else rows
            return self.replace_partitions(name, rows, [day], existing_days)
        _build_writer(rows, [day], gather=not single_day).mode("append").parquet(
            self.path(name)
        )
        return self._read_like(name, rows)

    def _read_like(self, name: str, rows: DataFrame) -> DataFrame:
        return self.read(name, rows.schema).selectExpr(
            *(f"`{column}`" for column in rows.columns)
        )


def _build_writer(
    rows: DataFrame, partition_by: Sequence[str], gather: bool = True
) -> DataFrameWriter:
    """Build a writer that avoids small files and ignores leftover output from killed jobs.

    Rebalancing colocates the rows of each table partition, but splits large partitions across
    tasks. Hadoop's committer publishes every completed task it finds under the job's attempt ID.
    Spark leaves that ID at 0, so each write sets its own.
    """
    output_df = (
        rows.hint("rebalance", *partition_by) if partition_by and gather else rows
    )
    attempt_id = secrets.randbelow(2**31)
    return output_df.write.partitionBy(*partition_by).option(
        _ATTEMPT_SETTING, attempt_id
    )


def get_partition_values(rows: DataFrame, partition_by: Sequence[str]) -> set[tuple]:
    """Return the distinct partition values in `rows`."""
    return set(map(tuple, rows.select(*partition_by).distinct().collect()))


def prune_to_matching_days(table: DataFrame, rows: DataFrame, day: str) -> DataFrame:
    """Prune a table partitioned by `day` to the dates present in `rows`."""
    days = {value for (value,) in get_partition_values(rows, [day])}
    day_filter = F.col(day).isin(*(days - {None}))
    return table.filter(
        day_filter | F.col(day).isNull() if None in days else day_filter
    )
