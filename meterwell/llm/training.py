"""Shared classifier utilities: the holdout split, example sampling and distributed array sums."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwell.llm.corpus import read_corpus
from meterwell.llm.scratch import freeing_shuffles

_NUM_SLICES = 64
_SLICE_SCHEMA = "slice_no long, values binary"


def is_held_out() -> Column:
    """Return whether a row is in the 20% holdout split. Rows with a null id are not."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)


def read_training_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    """Read `doc_id` and `column`, aliased to `label`, from the training split of the labels."""
    labels = read_corpus(spark, data_dir, "labels").filter(~is_held_out())
    return labels.select("doc_id", F.col(column).alias("label"))


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to `max_examples` rows of `text`, `label` and `draw` (the sampling hash).

    Rows with a null id or label are dropped. Multiple labels for an id are averaged, and multiple
    texts are deduplicated by keeping the first in sort order.
    """
    sampled_labels = (
        labels.filter("label IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.avg(F.col("label").cast("double")).alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .withColumn("draw", F.xxhash64("doc_id"))
        .orderBy("draw", "doc_id")
        .limit(max_examples)
    )
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("draw", "label")
        .agg(F.min("text").alias("text"))
    )


def predict_labels(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    """Return `doc_id`, `held_out`, `score` and `predicted` (1 if `score >= threshold`) per row."""
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def sum_over_partitions(
    df: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    zero: np.ndarray,
) -> np.ndarray:
    """Apply `partition_fn` to each partition of `df` and sum the arrays, each shaped like `zero`.

    The arrays are summed slice by slice in a shuffle, so only the total reaches the driver.
    """
    dtype = zero.dtype

    def serialize_slice(slice_no: int, values: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            {"slice_no": [slice_no], "values": [values.astype(dtype).tobytes()]}
        )

    def emit_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slice_no, values in enumerate(
            np.array_split(partition_fn(batches).ravel(), _NUM_SLICES)
        ):
            yield serialize_slice(slice_no, values)

    def sum_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for slice_no, values in zip(batch["slice_no"].to_pylist(), batch["values"]):
                partial_sum = np.frombuffer(values.as_buffer(), dtype).astype(
                    np.float64
                )
                sums[slice_no] = sums.get(slice_no, 0) + partial_sum
        for slice_no, values in sums.items():
            yield serialize_slice(slice_no, values)

    with freeing_shuffles(df.sparkSession):
        slices = (
            df.mapInArrow(emit_slices, _SLICE_SCHEMA)
            .repartition("slice_no")
            .mapInArrow(sum_slices, _SLICE_SCHEMA)
        )
        total = b"".join(values for _, values in sorted(slices.collect()))
    return np.frombuffer(total, dtype).reshape(zero.shape) if total else zero
