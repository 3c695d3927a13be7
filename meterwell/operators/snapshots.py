"""Deduplicate by key, keeping the latest snapshot, the first occurrence or an arbitrary copy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row by `order` for each key.

    Spark plans `row_number() = 1` as a group limit on both sides of the shuffle, so each input
    task shuffles one row per key however often the key repeats. Unlike `max_by` over a struct, this
    form also lets Spark prune columns that are unused downstream.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def get_latest_snapshots(snapshots_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the most recently polled snapshot of each entity."""
    return first_per_key(snapshots_df, keys, [F.desc("polled_at")])


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key, assuming rows with the same key are duplicate deliveries."""
    return first_per_key(df, keys, keys[:1])
