"""Job spend analysis: top spenders, trends and outliers.

Reports with a period cover the `days` full days before `as_of`. Unpriced usage is excluded.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterwell.functions.money import subtract_cost, total_cost
from meterwell.functions.times import epoch_ms
from meterwell.operators.enrichment import with_workspace
from meterwell.operators.joins import lookup
from meterwell.operators.quantiles import narrow_to_percentile
from meterwell.operators.ranking import top
from meterwell.plans.billing.attribution import RUN_KEYS
from meterwell.plans.billing.job_costs import daily_job_costs, daily_run_costs
from meterwell.plans.billing.job_definitions import JOB_KEYS, with_job_name
from meterwell.plans.billing.pricing import (
    get_covered_usage,
    filter_job_usage,
    read_job_costs,
)
from meterwell.settings import DEFAULT_AS_OF, Days
from meterwell.sources.tables import read_table, read_tables


def weekly_job_spend(
    spark: SparkSession, data_dir: str, weeks_back: int = 4
) -> DataFrame:
    """Compare job spend per workspace and week (from Monday) with `weeks_back` weeks earlier."""
    usage, prices, resources = read_tables(
        spark, data_dir, "billing_usage", "list_prices", "resource_list"
    )
    offset_days = -7 * weeks_back
    earlier_week_window = (
        Window.partitionBy("workspace_id")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(offset_days, offset_days)
    )
    weekly_costs = (
        get_covered_usage(filter_job_usage(usage), prices)
        .groupBy(
            "workspace_id",
            F.expr("date_sub(usage_date, weekday(usage_date)) AS week_start"),
        )
        .agg(total_cost("list_cost").alias("list_cost"))
        .withColumn("earlier_cost", F.max("list_cost").over(earlier_week_window))
    )
    return with_workspace(weekly_costs, resources).select(
        "workspace_id",
        "workspace_name",
        "week_start",
        "list_cost",
        "earlier_cost",
        subtract_cost("list_cost", "earlier_cost").alias("cost_change"),
    )


def most_expensive_jobs(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    days: int = 31,
    limit: int = 100,
) -> DataFrame:
    """Return the top jobs by list cost, each with the run count from its last billed day."""
    versions, resources = read_tables(spark, data_dir, "job_versions", "resource_list")
    job_totals = (
        daily_job_costs(read_job_costs(spark, data_dir, Days.before(as_of, days)))
        .groupBy(*JOB_KEYS)
        .agg(
            total_cost("list_cost").alias("list_cost"),
            F.max_by("runs", "usage_date").alias("latest_runs"),
            F.max("last_seen_ms").alias("last_seen_ms"),
        )
    )
    top_jobs = top(job_totals, [F.desc("list_cost"), *JOB_KEYS], limit)
    return with_workspace(with_job_name(top_jobs, versions), resources).select(
        "place",
        "workspace_id",
        "workspace_name",
        "job_id",
        "job_name",
        "list_cost",
        "latest_runs",
        "last_seen_ms",
    )


def most_expensive_runs(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    days: int = 31,
    limit: int = 100,
) -> DataFrame:
    """Return the top job runs by list cost."""
    run_costs = aggregate_run_costs(
        read_job_costs(spark, data_dir, Days.before(as_of, days))
    )
    top_runs = top(run_costs, [F.desc("list_cost"), *RUN_KEYS], limit)
    enriched_runs = with_job_name(top_runs, read_table(spark, data_dir, "job_versions"))
    return enriched_runs.select(
        "place", *RUN_KEYS, "job_name", "list_cost", "last_seen_ms"
    )


def aggregate_run_costs(job_costs: DataFrame) -> DataFrame:
    """Return the total cost and latest usage end time of each run, across all days."""
    return (
        job_costs.filter("run_id IS NOT NULL")
        .groupBy(*RUN_KEYS)
        .agg(
            total_cost("list_cost").alias("list_cost"),
            epoch_ms(F.max("usage_end_time")).alias("last_seen_ms"),
        )
    )


def top_job_spenders(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    days: int = 31,
    limit: int = 20,
) -> DataFrame:
    """Return the top combinations of job name, workspace name and run-as user by list cost."""
    versions, resources = read_tables(spark, data_dir, "job_versions", "resource_list")
    group_keys = ["job_name", "workspace_name", "run_as"]
    cost_agg = total_cost("list_cost").alias("list_cost")
    costs = read_job_costs(spark, data_dir, Days.before(as_of, days))
    costs_by_id = costs.groupBy(*JOB_KEYS, "run_as").agg(cost_agg)
    costs_by_name = (
        with_workspace(with_job_name(costs_by_id, versions), resources)
        .groupBy(*group_keys)
        .agg(cost_agg)
    )
    top_spenders = top(costs_by_name, [F.desc("list_cost"), *group_keys], limit)
    return top_spenders.select("place", *group_keys, "list_cost")


def job_spend_growth(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compare each job's spend in the eight days before `as_of` with the preceding seven days.

    Only jobs billed in both periods are included.
    """
    is_recent = F.col("usage_date") >= as_of - timedelta(days=8)
    job_totals = (
        read_job_costs(spark, data_dir, Days.before(as_of, 15))
        .groupBy(*JOB_KEYS)
        .agg(
            F.sum(F.when(is_recent, F.col("list_cost"))).alias("recent_cost"),
            F.sum(F.when(~is_recent, F.col("list_cost"))).alias("earlier_cost"),
        )
        .filter("recent_cost IS NOT NULL AND earlier_cost IS NOT NULL")
    )
    return with_job_name(
        job_totals, read_table(spark, data_dir, "job_versions")
    ).select(
        *JOB_KEYS,
        "job_name",
        "recent_cost",
        "earlier_cost",
        subtract_cost("recent_cost", "earlier_cost").alias("growth"),
    )


def run_cost_outliers(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF, days: int = 31
) -> DataFrame:
    """Compare each job's maximum run cost with the exact 90th percentile of its run costs.

    A run that was billed on two days counts as two observations.
    """
    costs = daily_run_costs(read_job_costs(spark, data_dir, Days.before(as_of, days)))
    job_stats = (
        narrow_to_percentile(costs, JOB_KEYS, "list_cost", 0.9, "near_p90")
        .groupBy(*JOB_KEYS)
        .agg(
            F.count("*").alias("runs"),
            total_cost("list_cost").alias("total_cost"),
            F.max("list_cost").alias("max_cost"),
            F.percentile("near_p90", 0.9).alias("p90_cost"),
        )
    )
    return with_job_name(
        job_stats, read_table(spark, data_dir, "job_versions")
    ).selectExpr(
        *JOB_KEYS,
        "job_name",
        "runs",
        "total_cost",
        "max_cost",
        "double(total_cost) / runs AS mean_cost",
        "p90_cost",
        "double(max_cost) - p90_cost AS deviation",
    )


def approx_run_cost_p90(
    spark: SparkSession, data_dir: str, accuracy: int = 1000
) -> DataFrame:
    """Estimate the 90th percentile of each job's run costs, within a rank error of `1 / accuracy`.

    The quantile sketch uses doubles, so the estimate is mapped back to the exact decimal cost.
    """
    run_costs = aggregate_run_costs(read_job_costs(spark, data_dir))
    estimates = run_costs.groupBy(*JOB_KEYS).agg(
        F.percentile_approx(F.col("list_cost").cast("double"), 0.9, accuracy).alias(
            "estimate"
        )
    )
    return (
        lookup(run_costs, estimates, JOB_KEYS)
        .groupBy(*JOB_KEYS)
        .agg(
            F.count("*").alias("runs"),
            F.max("list_cost").alias("max_cost"),
            F.expr(
                "min(list_cost) FILTER (WHERE double(list_cost) >= estimate) AS p90_cost"
            ),
        )
    )
