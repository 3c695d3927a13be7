"""Read and replay landed source tables as streams."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwell.operators.sizes import count_input_files
from meterwell.operators.snapshots import deduplicate_by_key
from meterwell.sources import folders
from meterwell.sources.schemas import TABLES, to_ddl
from meterwell.sources.tables import read_table, table_path


def read_table_stream(
    spark: SparkSession,
    path: str,
    name: str,
    files_per_batch: int = 1000,
    **options: bool,
) -> DataFrame:
    """Stream existing and new files from a source table's directory using its declared schema."""
    reader = spark.readStream.schema(to_ddl(TABLES[name])).options(**options)
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)


def replay_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    staging_dir: str,
    num_batches: int = 3,
    may_grow: bool = True,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Replay a source table in `num_batches` micro-batches, or more if `files_per_batch` requires.

    A directory is streamed in place if it has enough files or `may_grow` before a later run.
    Otherwise the rows are first staged, unchanged, as multiple files under `staging_dir`.
    """
    path = table_path(data_dir, name)
    df = read_table(spark, data_dir, name)
    options = {}
    if not folders.is_directory(spark, path) or not (
        may_grow or count_input_files(df) >= num_batches
    ):
        version = folders.get_file_version(spark, path)
        path = table_path(staging_dir, name)
        df = _stage_new_rows(df, version, path, num_batches)
        options = {"recursiveFileLookup": True}
    batch_size = max(1, math.ceil(count_input_files(df) / num_batches))
    return read_table_stream(
        spark, path, name, min(batch_size, files_per_batch), **options
    )


def _stage_new_rows(
    df: DataFrame, version: str, path: str, num_files: int
) -> DataFrame:
    """Append missing rows to the staged copy at `path` and return all staged rows.

    Existing files are left in place because the stream already tracks them.
    """
    spark = df.sparkSession
    version_path = f"{path}/_version"
    staged_paths = []
    while folders.is_committed(spark, next_path := f"{path}/rows_{len(staged_paths)}"):
        staged_paths.append(next_path)
    if folders.read_state_file(spark, version_path) != version:
        if staged_paths:
            df = _except_all(df, spark.read.schema(df.schema).parquet(*staged_paths))
        rows_per_file = max(1, math.ceil(df.count() / num_files))
        writer = df.write.options(
            maxRecordsPerFile=rows_per_file, **folders.SUCCESS_MARKER_OPTIONS
        )
        writer.mode("overwrite").parquet(next_path)
        folders.write_state_file(spark, version_path, version)
        staged_paths.append(next_path)
    return spark.read.schema(df.schema).parquet(*staged_paths)


def _except_all(df: DataFrame, other_df: DataFrame) -> DataFrame:
    """Emulate `df.exceptAll(other_df)`, which Spark does not support for map columns."""
    json_options = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    digest = F.md5(F.to_json(F.struct("*"), json_options)).alias("_digest")
    remaining_digests = df.select(digest).exceptAll(other_df.select(digest))
    distinct_df = deduplicate_by_key(df.select("*", digest), ["_digest"])
    return distinct_df.join(remaining_digests, "_digest").drop("_digest")
