"""Apply list prices to usage records.

A price covers a usage record if the cloud and SKU match and its validity period contains the whole
usage period. A record's cost is its quantity times the sum of all covering prices, so overlapping
prices add up and a record that spans a price change is unpriced. `price_coverage_audit` reports
both cases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterwell.functions.money import subtract_cost, total_cost, total_quantity
from meterwell.functions.times import epoch_ms
from meterwell.operators.joins import lookup
from meterwell.operators.sizes import estimate_size_bytes
from meterwell.session import run_concurrently
from meterwell.settings import Days
from meterwell.sources.store import Store
from meterwell.sources.tables import read_table, read_tables

PRICE_LOOKUP = "price_lookup"
SKIPPED_PRICES = "skipped_prices"

# Broadcast the price list if its total file size does not exceed this threshold.
BROADCAST_PRICE_BYTES = 4 * 2**20

_SKU_KEYS = ["cloud", "sku_name"]
_COVERS_CONDITION = "period.start <= usage_start_time AND period.end >= usage_end_time"
_OVERLAPS_CONDITION = "period.start < usage_end_time AND period.end > usage_start_time"
_MAX_TIMESTAMP = "TIMESTAMP_NTZ '9999-12-31 23:59:59.999999'"


def get_price_periods(prices: DataFrame) -> DataFrame:
    """Return `cloud`, `sku_name` and `period` for rows with a non-null start time and price."""
    return prices.filter(
        "price_start_time IS NOT NULL AND pricing.default IS NOT NULL"
    ).selectExpr(
        *_SKU_KEYS,
        f"struct(price_start_time AS start, coalesce(price_end_time, {_MAX_TIMESTAMP}) AS end,"
        " pricing.default AS price) AS period",
    )


def priced_usage(usage: DataFrame, prices: DataFrame, how: str = "left") -> DataFrame:
    """Join each usage record to its covering prices and add `list_cost`, null if none match.

    A record with multiple prices produces one row per price. All but one are flagged `is_repeat`,
    so records and quantities can be counted once without grouping by record. A match is a repeat if
    an earlier price also covers the record, which only requires a window over the price list.
    """
    preceding_window = (
        Window.partitionBy(*_SKU_KEYS)
        .orderBy("period")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    periods = get_price_periods(prices).select(
        F.col("cloud").alias("_cloud"),
        F.col("sku_name").alias("_sku_name"),
        "period",
        F.max("period.end").over(preceding_window).alias("_earlier_end"),
    )
    join_condition = F.expr(
        f"cloud = _cloud AND sku_name = _sku_name AND {_COVERS_CONDITION}"
    )
    if estimate_size_bytes(prices) <= BROADCAST_PRICE_BYTES:
        periods = F.broadcast(periods)
    else:
        # As in `lookup`, an extra join key lets Spark split a skewed SKU across tasks.
        join_condition &= F.expr("hash(sku_name) = hash(_sku_name)")
    return usage.join(periods, join_condition, how).selectExpr(
        "* EXCEPT (_cloud, _sku_name, period, _earlier_end)",
        "usage_quantity * period.price AS list_cost",
        "coalesce(_earlier_end >= usage_end_time, false) AS is_repeat",
    )


def get_covered_usage(usage: DataFrame, prices: DataFrame) -> DataFrame:
    """Return `priced_usage`, excluding records with no covering price."""
    return priced_usage(usage, prices, "inner")


def counted_quantity() -> Column:
    """Return the quantity of a `priced_usage` row, or null on repeats to avoid double counting."""
    return F.expr("IF(is_repeat, NULL, usage_quantity)")


def usage_totals() -> list[Column]:
    """Return the `records`, `quantity` and `list_cost` aggregate expressions for `priced_usage`."""
    return [
        F.expr("count_if(NOT is_repeat) AS records"),
        total_quantity(counted_quantity()).alias("quantity"),
        total_cost("list_cost").alias("list_cost"),
    ]


def read_priced_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return priced_usage(*read_tables(spark, data_dir, "billing_usage", "list_prices"))


def filter_job_usage(usage: DataFrame, days: Days = Days()) -> DataFrame:
    """Filter to job SKU usage with a workspace ID and extract `job_id`, `run_id` and `run_as`."""
    return (
        usage.filter("contains(sku_name, 'JOBS') AND workspace_id IS NOT NULL")
        .filter(days.include("usage_date"))
        .selectExpr(
            "*",
            "usage_metadata.job_id AS job_id",
            "usage_metadata.job_run_id AS run_id",
            "identity_metadata.run_as AS run_as",
        )
    )


def read_job_costs(
    spark: SparkSession, data_dir: str, days: Days = Days()
) -> DataFrame:
    """Read and price job usage, excluding records with no `job_id` or no covering price."""
    usage, prices = read_tables(spark, data_dir, "billing_usage", "list_prices")
    return get_covered_usage(
        filter_job_usage(usage, days).filter("job_id IS NOT NULL"), prices
    )


def price_lookup_refresh(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rebuild the flattened price lookup table and write invalid price rows to `SKIPPED_PRICES`.

    Open-ended prices get an end time of 0.
    """
    store = Store(spark, store_dir)
    prices = read_table(spark, data_dir, "list_prices").selectExpr(
        "*",
        "CASE WHEN price_start_time IS NULL THEN 'no_start_time'"
        " WHEN pricing.default IS NULL THEN 'no_price' END AS reason",
    )
    valid_prices = prices.filter("reason IS NULL").select(
        "account_id",
        epoch_ms("price_start_time").alias("price_start_ms"),
        F.zeroifnull(epoch_ms("price_end_time")).alias("price_end_ms"),
        "sku_name",
        "cloud",
        "currency_code",
        "usage_unit",
        F.col("pricing.default").alias("list_price"),
    )
    lookup_table, _ = run_concurrently(
        spark,
        lambda: store.replace(PRICE_LOOKUP, valid_prices),
        lambda: store.replace(SKIPPED_PRICES, prices.filter("reason IS NOT NULL")),
    )
    return lookup_table


def price_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize usage with no price or multiple prices, per day, cloud and SKU."""
    usage, prices = read_tables(spark, data_dir, "billing_usage", "list_prices")
    group_keys = ["usage_date", *_SKU_KEYS]
    usage_periods = usage.groupBy(
        *group_keys, "usage_start_time", "usage_end_time"
    ).agg(F.count("*").alias("records"), F.sum("usage_quantity").alias("quantity"))
    price_history = (
        get_price_periods(prices)
        .groupBy(*_SKU_KEYS)
        .agg(F.collect_list("period").alias("periods"))
    )
    coverage = lookup(usage_periods, price_history, _SKU_KEYS).selectExpr(
        "*",
        f"coalesce(array_size(filter(periods, period -> {_COVERS_CONDITION})), 0) AS covers",
        f"exists(periods, period -> {_OVERLAPS_CONDITION}) AS overlapped",
    )
    return coverage.groupBy(*group_keys).agg(
        F.sum("records").alias("records"),
        F.expr("sum(IF(covers = 0, records, 0)) AS unpriced_records"),
        total_quantity(F.expr("IF(covers = 0, quantity, NULL)")).alias(
            "unpriced_quantity"
        ),
        F.expr("sum(IF(covers = 0 AND overlapped, records, 0)) AS straddling_records"),
        F.expr("sum(IF(covers > 1, records, 0)) AS multi_priced_records"),
        total_quantity(F.expr("IF(covers > 1, quantity, NULL)")).alias(
            "multi_priced_quantity"
        ),
    )


def sku_only_price_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much joining prices on SKU alone overstates cost, per SKU and month.

    That join fans out across all clouds and historical prices, which inflates the cost.
    """
    usage, prices = read_tables(spark, data_dir, "billing_usage", "list_prices")
    sku_rates = get_price_periods(prices).groupBy("sku_name")
    sku_rates = sku_rates.agg(
        F.sum("period.price").cast("decimal(19,6)").alias("sku_rate")
    )
    return (
        lookup(priced_usage(usage, prices), sku_rates, ["sku_name"])
        .groupBy("sku_name", F.trunc("usage_date", "month").alias("usage_month"))
        .agg(
            total_quantity(counted_quantity()).alias("quantity"),
            total_cost(counted_quantity() * F.col("sku_rate")).alias("lookup_cost"),
            total_cost("list_cost").alias("valid_cost"),
        )
        .withColumn("overstated_cost", subtract_cost("lookup_cost", "valid_cost"))
    )
