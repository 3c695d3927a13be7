"""Tables that grow with the platform must not be broadcast, as that collects them on the driver."""

from functools import partial

import pytest

from meterwell.operators import joins
from meterwell.plans.billing.daily_run import daily_billing_run
from meterwell.plans.billing.job_costs import FAILURES
from meterwell.plans.billing.stored_report import stored_job_cost_report
from meterwell.plans.collector import (
    CATCH_UP_TIMINGS,
    collector_catch_up,
    collector_cycle,
)
from meterwell.plans.dashboards.standard import dataflow_dashboard, job_run_dashboard
from meterwell.plans.job_runs.feeds import JOB_RUN_EVENTS
from meterwell.plans.spark_apps.response_collection import (
    collect_response_files,
    count_samples_per_response,
)
from meterwell.sources.store import Store
from meterwell.sources.tables import read_table
from tests.comparing import largest_broadcast
from tests.rows import (
    at,
    job_run,
    job_version,
    price,
    resource,
    run_slice,
    update_event,
    usage,
    values,
)

LARGE_ROW_COUNT = 3000


@pytest.fixture
def broadcast_by(spark, configure, tmp_path):
    """Return a function that measures a job's largest broadcast.

    The broadcast threshold is set so that `LARGE_ROW_COUNT` rows fit within it on disk but
    exceed it in memory.
    """
    configure({"spark.sql.autoBroadcastJoinThreshold": "64k"})
    return partial(largest_broadcast, spark, tmp_path)


@pytest.fixture
def land_among_many(land):
    clusters = [
        resource(f"cluster-{n}", "cluster", f"name-{n}") for n in range(LARGE_ROW_COUNT)
    ]
    return partial(land, resource_list=[resource("w", "workspace", "main"), *clusters])


def test_collector_cycle_does_not_broadcast_all_resources(
    spark, land_among_many, broadcast_by, store_dir
):
    data_dir = land_among_many(job_runs=[job_run(1, 10, 20, cluster_id="cluster-7")])
    run_cycle = partial(
        collector_cycle, spark, data_dir, store_dir, feeds=["job_run_feed"]
    )
    assert broadcast_by(run_cycle) < LARGE_ROW_COUNT
    stored_df = Store(spark, store_dir).read(JOB_RUN_EVENTS.name)
    assert (
        values(stored_df, "workspace_name", "cluster_name") == [("main", "name-7")] * 2
    )


def test_catch_up_does_not_broadcast_stored_keys(spark, land, broadcast_by, store_dir):
    data_dir = land(
        job_runs=[job_run(n, 10, polled=20) for n in range(LARGE_ROW_COUNT)]
        + [job_run(0, 10, 50)]
    )
    timings = {"job_run_feed": CATCH_UP_TIMINGS["job_run_feed"]}
    run_catch_up = partial(
        collector_catch_up, spark, data_dir, store_dir, at(0), [at(30), at(60)], timings
    )
    assert broadcast_by(run_catch_up) < LARGE_ROW_COUNT
    assert values(run_catch_up().groupBy("event").count()) == [
        ("complete", 1),
        ("start", LARGE_ROW_COUNT),
    ]


def test_append_new_does_not_broadcast_wide_table_keys(spark, broadcast_by, store_dir):
    literal_columns = [f"'same' AS column_{n}" for n in range(60)]
    wide_df = spark.range(0, LARGE_ROW_COUNT + 1, numPartitions=1).selectExpr(
        "id", *literal_columns
    )
    store = Store(spark, store_dir)
    store.append("wide", wide_df.filter("id > 0"))
    assert (
        broadcast_by(partial(store.append_new, "wide", wide_df, ["id"]))
        < LARGE_ROW_COUNT
    )
    assert values(store.read("wide"), "id") == values(wide_df, "id")


def test_join_prefilter_has_bounded_size_and_no_false_negatives(
    spark, broadcast_by, monkeypatch
):
    monkeypatch.setattr(joins, "SIEVE_WORDS", 512)
    prefilter = partial(
        joins.sieved,
        spark.range(10 * LARGE_ROW_COUNT),
        spark.range(LARGE_ROW_COUNT),
        "id",
    )
    assert broadcast_by(lambda: prefilter().collect()) <= 512
    candidates = values(prefilter())
    assert (
        candidates[:LARGE_ROW_COUNT] == values(spark.range(LARGE_ROW_COUNT))
        and len(candidates) < 2 * LARGE_ROW_COUNT
    )


def test_response_collection_does_not_broadcast_all_resources(
    spark, land_among_many, broadcast_by, tmp_path, store_dir
):
    resources_df = read_table(spark, land_among_many(), "resource_list")
    landing_dir = tmp_path / "landing"
    (landing_dir / "endpoint=executors").mkdir(parents=True)
    (landing_dir / "endpoint=executors" / "0").write_text(
        '{"response_id":1,"polled_at":"2025-03-25T10:00:00","cluster_id":"cluster-7",'
        '"payload":[{"id":"1"}]}'
    )
    run_collection = partial(
        collect_response_files, spark, str(landing_dir), resources_df, store_dir
    )
    assert broadcast_by(run_collection) < LARGE_ROW_COUNT
    sample_counts_df = count_samples_per_response(Store(spark, store_dir), resources_df)
    assert values(sample_counts_df, "kind", "cluster_name") == [("executor", "name-7")]


def test_billing_run_does_not_broadcast_jobs_or_job_costs(
    spark, land_among_many, broadcast_by, store_dir
):
    job_ids = [str(n) for n in range(LARGE_ROW_COUNT)]
    data_dir = land_among_many(
        billing_usage=[usage(0, job=job_id) for job_id in job_ids],
        list_prices=[price()],
        job_versions=[
            job_version(int(job_id), 0, f"job-{job_id}", job_id=job_id)
            for job_id in job_ids
        ],
        job_run_timeline=[run_slice(0, 1, "FAILED", job_id) for job_id in job_ids],
    )
    assert (
        broadcast_by(partial(daily_billing_run, spark, data_dir, store_dir))
        < LARGE_ROW_COUNT
    )
    failures_df = FAILURES.read(Store(spark, store_dir))
    assert values(failures_df, "count(DISTINCT job_name)", "sum(list_cost)") == [
        (LARGE_ROW_COUNT, LARGE_ROW_COUNT)
    ]


def test_dataflow_dashboard_does_not_broadcast_all_resources(
    spark, land_among_many, broadcast_by
):
    data_dir = land_among_many(
        flow_events=[update_event(10), update_event(20, "COMPLETED")]
    )
    assert (
        broadcast_by(lambda: dataflow_dashboard(spark, data_dir).collect())
        < LARGE_ROW_COUNT
    )


def test_stored_cost_report_does_not_broadcast_all_resources(
    spark, land_among_many, broadcast_by, store_dir
):
    data_dir = land_among_many(billing_usage=[usage(0, "2")], list_prices=[price("3")])
    run_report = partial(stored_job_cost_report, spark, data_dir, store_dir)
    assert broadcast_by(lambda: run_report().collect()) < LARGE_ROW_COUNT
    assert values(run_report(), "workspace_name", "list_cost") == [("main", 6)]


def test_job_run_dashboard_does_not_broadcast_all_resources(
    spark, land_among_many, broadcast_by
):
    data_dir = land_among_many(job_runs=[job_run(1, 10, 20, cluster_id="cluster-7")])
    assert (
        broadcast_by(lambda: job_run_dashboard(spark, data_dir).collect())
        < LARGE_ROW_COUNT
    )
