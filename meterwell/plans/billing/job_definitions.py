"""Derive the current definition of each job from its change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwell.functions.tags import tag_entries
from meterwell.operators.joins import lookup
from meterwell.operators.snapshots import first_per_key
from meterwell.settings import require
from meterwell.sources.keyed_table import KeyedTable
from meterwell.sources.store import Store
from meterwell.sources.tables import read_table

JOB_KEYS = ("workspace_id", "job_id")
JOB_DEFINITIONS = "job_definitions"

_VERSION_ORDER_COLUMNS = ("change_time", "version_id")


def get_current_jobs(versions: DataFrame) -> DataFrame:
    """Return each job's latest version by `change_time`, breaking ties by highest `version_id`."""
    return first_per_key(
        versions, JOB_KEYS, [F.desc(column) for column in _VERSION_ORDER_COLUMNS]
    )


def with_job_name(df: DataFrame, versions: DataFrame) -> DataFrame:
    return lookup(
        df,
        get_current_jobs(versions).selectExpr(*JOB_KEYS, "name AS job_name"),
        JOB_KEYS,
    )


def with_job_name_and_tags(df: DataFrame, versions: DataFrame) -> DataFrame:
    """Add `job_name` and `job_tags`, an array of the job's key-value tag entries."""
    jobs = get_current_jobs(versions).selectExpr(
        *JOB_KEYS, "name AS job_name", "map_entries(tags) AS job_tags"
    )
    return lookup(df, jobs, JOB_KEYS)


def job_definitions_upsert(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, loads: int = 3
) -> DataFrame:
    """Incrementally upsert the change log into the table of current job definitions.

    Versions ingested since the last run are applied in ingestion order, in up to `loads` separately
    committed batches. Each batch is identified by its last version ID, which serves as the
    high-water mark for the next run. A late-arriving change never overwrites a newer stored one.
    """
    require(loads > 0, "loads must be positive")
    versions = read_table(spark, data_dir, "job_versions").select(
        *JOB_KEYS,
        "version_id",
        "name",
        "change_time",
        tag_entries("tags").alias("tags"),
    )
    table = KeyedTable(
        Store(spark, store_dir), JOB_DEFINITIONS, versions.schema, JOB_KEYS
    )

    high_water_mark = table.last_load()
    pending_versions = (
        versions
        if high_water_mark is None
        else versions.filter(F.col("version_id") > high_water_mark)
    )
    min_id, max_id = pending_versions.agg(
        F.min("version_id"), F.max("version_id")
    ).first()
    if min_id is not None:
        batch_bounds = sorted(
            {
                min_id + (max_id + 1 - min_id) * index // loads
                for index in range(loads + 1)
            }
        )
        for start, stop in zip(batch_bounds, batch_bounds[1:]):
            batch = versions.filter(F.col("version_id").between(start, stop - 1))
            table.upsert_best(stop - 1, batch, greatest=_VERSION_ORDER_COLUMNS)
    return table.read()
