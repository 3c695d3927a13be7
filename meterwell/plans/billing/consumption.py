"""Consumption and cost of all usage, by day, SKU, compute and tag. Unpriced usage costs 0."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwell.functions.money import subtract_cost, total_cost, total_quantity
from meterwell.functions.tags import merge_tags
from meterwell.operators.joins import lookup
from meterwell.plans.billing.job_definitions import with_job_name_and_tags
from meterwell.plans.billing.pricing import (
    counted_quantity,
    read_priced_usage,
    usage_totals,
)
from meterwell.session import checkpoint_dataframe
from meterwell.settings import DEFAULT_AS_OF, Days
from meterwell.sources.tables import read_table


def consumption_period_comparison(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    days: int = 31,
    days_back: int = 61,
) -> DataFrame:
    """Compare quantity and cost over the last `days` days with the period `days_back` days earlier.

    Returns one row per SKU (scope `sku`), a subtotal for job SKUs (`jobs`) and a grand total
    (`all`). The last two are present even when there is no usage.
    """
    period_filters = {
        "current": Days.before(as_of, days).include("usage_date"),
        "earlier": Days.before(as_of - timedelta(days=days_back), days).include(
            "usage_date"
        ),
    }
    measures = {
        "quantity": (counted_quantity(), total_quantity),
        "cost": (F.col("list_cost"), total_cost),
    }
    totals = {
        f"{period}_{measure}": (F.when(in_period, amount), agg_func)
        for measure, (amount, agg_func) in measures.items()
        for period, in_period in period_filters.items()
    }
    sku_totals_df = (
        read_priced_usage(spark, data_dir)
        .filter(period_filters["current"] | period_filters["earlier"])
        .groupBy("sku_name")
        .agg(
            *(
                agg_func(amount).alias(name)
                for name, (amount, agg_func) in totals.items()
            )
        )
    )
    scopes = "array_compact(array('sku', 'all', IF(contains(sku_name, 'JOBS'), 'jobs', NULL)))"
    required_scopes_df = spark.sql(
        "SELECT * FROM VALUES ('jobs'), ('all') AS scopes(scope)"
    )
    cost_change = subtract_cost("current_cost", "earlier_cost").cast("double")
    return (
        sku_totals_df.selectExpr("*", f"explode({scopes}) AS scope")
        .unionByName(required_scopes_df, allowMissingColumns=True)
        .groupBy("scope", F.expr("IF(scope = 'sku', sku_name, NULL) AS sku_name"))
        .agg(*(agg_func(name).alias(name) for name, (_, agg_func) in totals.items()))
        .withColumn(
            "cost_change_percent", F.try_divide(100 * cost_change, "earlier_cost")
        )
    )


def daily_cost_by_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily record count, quantity and cost per SKU, filling missing days with zeros.

    The row with a null SKU is the daily total.
    """
    priced_df = read_priced_usage(spark, data_dir)
    daily_df = checkpoint_dataframe(
        priced_df.groupBy("usage_date", "sku_name").agg(*usage_totals())
    )
    calendar = daily_df.select(
        F.sequence(F.min("usage_date"), F.max("usage_date"))
    ).scalar()
    date_spine_df = (
        daily_df.select("sku_name").distinct().withColumn("calendar", calendar)
    )
    date_spine_df = date_spine_df.selectExpr(
        "sku_name", "explode_outer(calendar) AS usage_date"
    )
    return (
        daily_df.unionByName(date_spine_df, allowMissingColumns=True)
        .groupingSets(
            [["usage_date", "sku_name"], ["usage_date"]], "usage_date", "sku_name"
        )
        .agg(
            F.zeroifnull(F.sum("records")).alias("records"),
            total_quantity("quantity").alias("quantity"),
            total_cost("list_cost").alias("list_cost"),
        )
    )


def daily_cost_by_compute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily quantity and cost by the name of the billed cluster, job cluster or warehouse.

    Job clusters are those whose name starts with `job`. Resources that are unnamed or missing from
    `resource_list` are excluded.
    """
    resources_df = read_table(spark, data_dir, "resource_list").filter(
        "name IS NOT NULL"
    )
    resource_totals_df = (
        read_priced_usage(spark, data_dir)
        .selectExpr(
            "*",
            "stack(2, 'cluster', usage_metadata.cluster_id,"
            " 'warehouse', usage_metadata.warehouse_id) AS (billed_as, resource_id)",
        )
        .filter("resource_id != ''")
        .groupBy("usage_date", "billed_as", "resource_id")
        .agg(*usage_totals())
    )
    kind = "IF(billed_as = 'cluster' AND startswith(name, 'job'), 'job_cluster', billed_as)"
    return (
        lookup(
            resource_totals_df,
            resources_df.select("resource_id", "name"),
            ["resource_id"],
            "inner",
        )
        .groupBy(
            "usage_date",
            F.expr(f"{kind} AS compute_kind"),
            F.expr("name AS compute_name"),
        )
        .agg(
            total_quantity("quantity").alias("quantity"),
            total_cost("list_cost").alias("list_cost"),
        )
    )


def cost_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly chargeback by tag.

    A record is counted in full under each of its own tags and its job's tags. Untagged usage is
    reported under a null key.
    """
    monthly_totals_df = (
        read_priced_usage(spark, data_dir)
        .groupBy(
            F.col("usage_metadata.job_id").alias("job_id"),
            "workspace_id",
            F.trunc("usage_date", "month").alias("usage_month"),
            F.map_entries("custom_tags").alias("tags"),
        )
        .agg(*usage_totals())
    )
    return (
        with_job_name_and_tags(
            monthly_totals_df, read_table(spark, data_dir, "job_versions")
        )
        .withColumn("tags", merge_tags(F.col("tags"), F.col("job_tags")))
        .selectExpr("*", "inline_outer(tags) AS (tag_key, tag_value)")
        .groupBy("usage_month", "tag_key", "tag_value")
        .agg(
            F.sum("records").alias("records"),
            total_cost("list_cost").alias("list_cost"),
        )
    )


def approx_unique_counts(
    spark: SparkSession, data_dir: str, precision: int = 14
) -> DataFrame:
    """Estimate distinct counts of billed clusters and job runs per day, per workspace and overall.

    One pass builds a HyperLogLog sketch of `2 ** precision` registers for each workspace and day.
    The sketches are merged for each scope, with a typical error below one percent by default.
    """
    cluster_id = F.expr("nullif(usage_metadata.cluster_id, '')")
    run_id = F.col("usage_metadata.job_run_id")
    run_hash = F.when(run_id.isNotNull(), F.xxhash64("workspace_id", run_id))
    sketches_df = (
        read_table(spark, data_dir, "billing_usage")
        .filter("workspace_id IS NOT NULL")
        .groupBy("usage_date", "workspace_id")
        .agg(
            F.count("*").alias("records"),
            F.hll_sketch_agg(cluster_id, precision).alias("clusters"),
            F.hll_sketch_agg(run_hash, precision).alias("runs"),
        )
    )
    return (
        sketches_df.groupingSets(
            [["usage_date"], ["workspace_id"], []], "usage_date", "workspace_id"
        )
        .agg(
            F.expr("decode(grouping_id(), 1, 'day', 2, 'workspace', 'all') AS scope"),
            F.sum("records").alias("records"),
            F.hll_sketch_estimate(F.hll_union_agg("clusters")).alias("clusters"),
            F.hll_sketch_estimate(F.hll_union_agg("runs")).alias("runs"),
        )
        .filter("records > 0")
        .select("scope", "usage_date", "workspace_id", "records", "clusters", "runs")
    )
