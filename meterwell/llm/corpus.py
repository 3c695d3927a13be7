"""Helpers for reading corpus tables and joining per-document results back to their rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwell.operators.joins import skew_join
from meterwell.sources.tables import table_path

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once no matter how often `func` references it."""
    return F.transform(F.array(value), func)[0]


def tokenize_words(text: Column | str, separator: str = WHITESPACE_PATTERN) -> Column:
    """Split text on the `separator` regex into non-empty words. Null text gives an empty array."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separator), "")


def document_key() -> Column:
    """Build the `document` key, which identifies a document even if IDs are null or reused.

    Rows with the same `doc_id` and `text` share a key. Keys sort by ID, nulls first.
    """
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("document")


def join_document_results(
    docs: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join `docs` to a table with one row per `document`.

    The columns of `docs` are nested in the `row` struct to avoid name collisions.
    """
    keyed_docs = docs.select(document_key(), F.struct("*").alias("row"))
    return skew_join(keyed_docs, results.hint("shuffle_hash"), ["document"], how)
