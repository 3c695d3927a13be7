"""Streaming cost aggregation over billing records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterwell.plans.billing.pricing import priced_usage, usage_totals
from meterwell.sources.tables import read_table
from meterwell.streaming.runner import TriggerConfig, StreamingJob

_DAILY_SKU_KEY = ["usage_date", "workspace_id", "sku_name"]


def stream_daily_cost(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain the daily record count, quantity and list cost per workspace and SKU.

    Retractions and restatements arrive weeks late and must still correct their usage date, so there
    is no watermark. State holds only the totals and does not grow with the number of records.
    """
    stream = StreamingJob("daily_cost", spark, data_dir, store_dir, pace)
    usage = priced_usage(
        stream.read("billing_usage"), read_table(spark, data_dir, "list_prices")
    )
    totals = usage.groupBy(*_DAILY_SKU_KEY).agg(*usage_totals())
    return stream.upsert(totals, "live_daily_cost", _DAILY_SKU_KEY, "update")
