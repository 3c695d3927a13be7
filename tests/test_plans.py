"""Test physical plan properties that matter at scale but are not visible in small results."""

import re
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from meterwell.operators.joins import lookup
from meterwell.operators.snapshots import first_per_key
from meterwell.plans.billing.job_costs import daily_job_costs
from meterwell.plans.billing.pricing import read_job_costs
from meterwell.plans.dataflows.feeds import update_lifecycle
from meterwell.plans.job_runs.feeds import job_run_events, run_state_counts
from meterwell.plans.spark_apps import work
from meterwell.plans.spark_apps.feeds import task_events
from meterwell.plans.sql_queries.feed import query_events
from meterwell.plans.sql_queries.reports import query_health_counts
from meterwell.settings import DEFAULT_NOW, Collection, Days
from meterwell.sources.tables import read_tables
from tests.comparing import get_physical_plan


@pytest.fixture(autouse=True)
def whole_plans(configure):
    configure({"spark.sql.maxMetadataStringLength": "5000"})


def test_job_costs_push_down_filters_and_prune_columns(spark, sample_dir):
    plan = get_physical_plan(
        daily_job_costs(read_job_costs(spark, sample_dir, Days(date(2025, 3, 1))))
    )
    assert "GreaterThanOrEqual(usage_date,2025-03-01)" in plan
    assert "StringContains(sku_name,JOBS)" in plan
    assert "usage_metadata:struct<job_id:string,job_run_id:string>" in plan
    assert "BroadcastHashJoin" in plan and "Window" not in plan


def test_snapshots_are_deduplicated_before_shuffle_and_query_text_is_pruned(
    spark, sample_dir
):
    plan = get_physical_plan(query_health_counts(spark, sample_dir))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)
    assert "query_text" not in plan


def test_lookback_is_pushed_down_and_unused_nested_fields_are_pruned(spark, sample_dir):
    runs_df, events_df, resources_df = read_tables(
        spark, sample_dir, "job_runs", "flow_events", "resource_list"
    )
    collection = Collection(cursor=DEFAULT_NOW, lookback=timedelta(days=1))
    run_plan = get_physical_plan(job_run_events(runs_df, resources_df, collection))
    assert "task_key" not in run_plan
    count_plan = get_physical_plan(run_state_counts(runs_df, resources_df, collection))
    assert "GreaterThanOrEqual(polled_at,2025-04-06T00:00)" in count_plan
    update_plan = get_physical_plan(
        update_lifecycle(events_df, resources_df, collection)
    )
    assert "GreaterThanOrEqual(event_time,2025-04-04)" in update_plan
    assert "expectations" not in update_plan


def test_wide_columns_are_shuffled_at_most_twice(spark, sample_dir, configure, capsys):
    def count_exchanges(column: str, df) -> int:
        df.explain("formatted")
        return len(
            re.findall(rf"Exchange\nInput .*\b{column}#", capsys.readouterr().out)
        )

    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    tables = ("query_history", "spark_stages", "resource_list")
    queries_df, stages_df, resources_df = read_tables(spark, sample_dir, *tables)
    stages_df = work.get_latest_stages(stages_df, F.map_values("tasks"))
    jobs_df = work.read_jobs(spark, sample_dir)
    assert (
        count_exchanges(
            "query_text", query_events(queries_df, resources_df, Collection())
        )
        == 2
    )
    assert (
        count_exchanges(
            "tasks", task_events(stages_df, jobs_df, resources_df, Collection())
        )
        == 2
    )


def test_skew_join_is_optimized_between_operations_on_the_same_key(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    facts_df = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS payload"
    )
    versions_df = spark.range(1000).selectExpr("id div 2 AS key", "id AS version")
    joined_df = lookup(
        facts_df, first_per_key(versions_df, ["key"], ["version"]), ["key"]
    )
    aggregated_df = joined_df.groupBy("key").agg(F.max("payload"), F.max("version"))
    assert len(aggregated_df.collect()) == 60_001
    assert "skew=true" in get_physical_plan(aggregated_df)
