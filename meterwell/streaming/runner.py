"""Source, trigger and checkpoint management for Structured Streaming jobs."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterwell.functions.times import format_interval
from meterwell.operators.joins import lookup
from meterwell.session import checkpoint_dataframe, is_local_mode
from meterwell.settings import require
from meterwell.sources import folders
from meterwell.sources.keyed_table import KeyedTable
from meterwell.sources.replay import read_table_stream, replay_table
from meterwell.sources.store import Store
from meterwell.sources.tables import table_path

# Added by `StreamingJob.run_by_key`: the processing time of the first batch containing a row's key.
FIRST_SEEN_COLUMN = "first_seen_ms"


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and micro-batch size settings for a stream.

    By default, the stream processes the available data in about `batches` micro-batches and stops.
    If `every` is set, it keeps running and polls for new files at that interval. In both modes, a
    batch has at most `files_per_batch` files, and a stream restarted on the same store resumes from
    its checkpoint.
    """

    batches: int = 3
    every: timedelta | None = None
    files_per_batch: int = 1000

    def __post_init__(self) -> None:
        require(
            self.batches > 0 and self.files_per_batch > 0,
            "batch sizes must be positive",
        )
        require(
            self.every is None or self.every >= timedelta(0),
            "every must not be negative",
        )


class StreamingJob:
    """A named streaming job whose tables and checkpoint share one store."""

    def __init__(
        self,
        name: str,
        spark: SparkSession,
        data_dir: str,
        store_dir: str | None,
        trigger: TriggerConfig,
    ) -> None:
        self.store = Store(spark, store_dir)
        self._data_dir = data_dir
        self._pace = trigger
        self._resumable = store_dir is not None
        self._checkpoint = self.store.path(f"streams/{name}/checkpoint")
        self._staging = self.store.path(f"streams/{name}/input")
        self._batch_table = f"streams/{name}/batch"

    def read(self, table: str) -> DataFrame:
        spark = self.store.spark
        data_dir = self._data_dir
        trigger = self._pace
        if trigger.every is not None:
            return read_table_stream(
                spark, table_path(data_dir, table), table, trigger.files_per_batch
            )
        replay_args = (trigger.batches, self._resumable, trigger.files_per_batch)
        return replay_table(spark, data_dir, table, self._staging, *replay_args)

    def table(
        self,
        name: str,
        schema: StructType,
        keys: Sequence[str],
        time_key: str | None = None,
    ) -> KeyedTable:
        """Return a keyed table that uses this stream's batch IDs as load IDs.

        A previously loaded table requires the checkpoint. Without it, batch IDs would restart at 0
        and the table would skip those batches as already applied.
        """
        table = KeyedTable(self.store, name, schema, keys, time_key)
        require(
            table.last_load() is None
            or folders.exists(self.store.spark, self._checkpoint),
            f"{name} holds rows but the stream's checkpoint is gone; use a new store",
        )
        return table

    def table_by_arrival(
        self, name: str, schema: StructType, keys: Sequence[str]
    ) -> KeyedTable:
        """Return a keyed table for `run_by_key` that prunes files by each key's first-seen time."""
        table_schema = StructType(list(schema)).add(FIRST_SEEN_COLUMN, "long")
        return self.table(
            name, table_schema, [*keys, FIRST_SEEN_COLUMN], time_key=FIRST_SEEN_COLUMN
        )

    def run_by_key(
        self,
        df: DataFrame,
        keys: Sequence[str],
        process_batch: Callable[[DataFrame, int], None],
        preprocess: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
    ) -> None:
        """Like `run`, but add `FIRST_SEEN_COLUMN` to each batch. `keys` must not contain nulls.

        The state store holds one timestamp per key and is queried only for the batch's keys. Stored
        with each row, the timestamp enables file pruning, so no batch has to scan the full history.
        `preprocess` is applied to each batch first, before any shuffle by key.
        """
        timestamped = df.withColumn(
            FIRST_SEEN_COLUMN, F.unix_millis(F.current_timestamp())
        )
        first_seen_by_key = timestamped.groupBy(*keys).agg(
            F.min(FIRST_SEEN_COLUMN).alias(FIRST_SEEN_COLUMN)
        )

        def process_with_first_seen(combined_df: DataFrame, batch_id: int) -> None:
            # Reread in the caller's session: a stateful stream's session cannot split skewed keys.
            combined_df = self.store.replace(self._batch_table, combined_df)
            is_input_row = F.isnull(FIRST_SEEN_COLUMN)
            batch_df = preprocess(
                combined_df.filter(is_input_row).drop(FIRST_SEEN_COLUMN)
            )
            first_seen = combined_df.filter(~is_input_row).select(
                *keys, FIRST_SEEN_COLUMN
            )
            process_batch(
                checkpoint_dataframe(lookup(batch_df, first_seen, keys, "inner")),
                batch_id,
            )

        self.run(
            df.unionByName(first_seen_by_key, allowMissingColumns=True),
            process_with_first_seen,
            "update",
        )

    def too_late_ms(self, batch_id: int) -> int:
        """Return the previous batch's watermark, the event time up to which Spark drops rows."""
        offset_log = folders.read_state_file(
            self.store.spark, f"{self._checkpoint}/offsets/{batch_id - 1}"
        )
        return (
            json.loads(offset_log.splitlines()[1])["batchWatermarkMs"]
            if offset_log
            else 0
        )

    def upsert(
        self, df: DataFrame, name: str, keys: Sequence[str], output_mode: str
    ) -> DataFrame:
        """Upsert a stateful stream's output into a keyed table and return the table's contents."""
        table = self.table(name, df.schema, keys)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if table.has_applied(batch_id):
                # Spark must compute the batch to advance its state, even if it is already stored.
                batch_df.write.format("noop").mode("overwrite").save()
            else:
                table.upsert(batch_id, batch_df)

        self.run(df, process_batch, output_mode)
        return table.read()

    def run(
        self,
        df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        output_mode: str | None = None,
    ) -> None:
        """Call `process_batch` with each micro-batch of `df` and its ID until the query terminates.

        Set `output_mode` only for stateful streams. Spark retries an interrupted batch with the
        same ID and rows, so `process_batch` must be idempotent.
        """
        writer = df.writeStream.foreachBatch(process_batch).option(
            "checkpointLocation", self._checkpoint
        )
        if self._pace.every is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=format_interval(self._pace.every))
        with (
            _limit_local_shuffle_partitions(self.store.spark)
            if output_mode
            else nullcontext()
        ):
            query = writer.start(outputMode=output_mode)
        try:
            query.awaitTermination()
        finally:
            query.stop()


@contextmanager
def _limit_local_shuffle_partitions(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap shuffle partitions at the thread count in local mode.

    A stream copies this setting at startup and commits every state partition in every batch.
    Unlike in a batch job, adaptive query execution cannot coalesce these partitions.
    """
    conf_key = "spark.sql.shuffle.partitions"
    num_threads = spark.sparkContext.defaultParallelism
    original_partitions = spark.conf.get(conf_key)
    should_limit = is_local_mode(spark) and int(original_partitions) > num_threads
    if should_limit:
        spark.conf.set(conf_key, num_threads)
    try:
        yield
    finally:
        if should_limit:
            spark.conf.set(conf_key, original_partitions)
