"""Temporary storage for the intermediate tables of multi-pass jobs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwell.session import checkpoint_dataframe, new_work_dir

BROADCAST_BYTES = 32 * 2**20

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of queries created in this context as soon as they finish.

    Otherwise the files from every pass stay on disk until the JVM runs garbage collection.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


class ScratchDirectory:
    """A temporary directory under the shared work directory, deleted when the `with` block exits.

    Its tables survive executor loss. Unlike checkpoints, they support column pruning and give Spark
    accurate size statistics. Set `dictionaries=False` to disable Parquet dictionary encoding, which
    speeds up writes of high-cardinality data such as hashes.
    """

    def __init__(self, spark: SparkSession, dictionaries: bool = True) -> None:
        self._spark = spark
        self._options = {} if dictionaries else {"parquet.enable.dictionary": "false"}
        self._folder = new_work_dir(spark)
        self._numbers = count()

    def __enter__(self) -> ScratchDirectory:
        return self

    def __exit__(self, *_: object) -> None:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)

    def table(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows` as a Parquet table that is valid only inside the `with` block."""
        path = f"{self._folder}/{next(self._numbers)}"
        with freeing_shuffles(self._spark):
            rows.select("*").write.options(**self._options).parquet(path)
        return self._spark.read.schema(rows.schema).parquet(path)

    def result(self, rows: DataFrame) -> DataFrame:
        """Checkpoint `rows` so the result remains valid after the `with` block exits."""
        with freeing_shuffles(self._spark):
            return checkpoint_dataframe(rows.select("*"))


def broadcast_if_small(df: DataFrame, row_bytes: Column | int) -> DataFrame:
    """Sum `row_bytes` over `df`, then hint a broadcast join if it is small or sort-merge if not."""
    total_bytes = df.agg(F.sum(F.lit(row_bytes))).first()[0] or 0
    return df.hint("broadcast" if total_bytes <= BROADCAST_BYTES else "merge")
