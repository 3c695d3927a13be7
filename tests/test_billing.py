from datetime import date, datetime, timedelta
from pathlib import Path
from unittest.mock import Mock

import pytest

from meterwell import expected_sql
from meterwell.plans.billing import job_costs
from meterwell.plans.billing.attribution import run_cost_by_result
from meterwell.plans.billing.daily_run import daily_billing_run
from meterwell.plans.billing.job_definitions import job_definitions_upsert
from meterwell.plans.billing.pricing import (
    SKIPPED_PRICES,
    price_lookup_refresh,
    read_priced_usage,
    usage_totals,
)
from meterwell.plans.billing.usage import USAGE_EVENTS, late_usage_merge, usage_export
from meterwell.plans.steps import RUN_LOG, StepsFailed
from meterwell.settings import BillingScope, Days, InvalidSettings
from meterwell.sources.store import Store
from tests.comparing import assert_matches_sql
from tests.rows import job_version, price, resource, run_slice, usage, values

DAY_1 = date(2025, 3, 25)
DAY_2 = date(2025, 3, 26)
USER_COLUMNS = {
    "run_as",
    "cluster_creator",
    "cluster_single_user_name",
    "warehouse_creator",
}


def test_overlapping_prices_are_summed_and_usage_spanning_a_price_change_is_unpriced(
    spark, land
):
    data_dir = land(
        billing_usage=[usage(hour, "2", run=str(hour)) for hour in (0, 1, 2)],
        list_prices=[price("1", to_hour=1.5), price("10", 1.5), price("100", 2)],
    )
    usage_by_run = read_priced_usage(spark, data_dir).groupBy(
        "usage_metadata.job_run_id"
    )
    assert values(usage_by_run.agg(*usage_totals())) == [
        ("0", 1, 2, 2),
        ("1", 1, 2, 0),
        ("2", 1, 2, 220),
    ]


def test_price_refresh_overwrites_lookup_and_reports_skipped_prices(
    spark, land, odd_dir, store_dir
):
    price_lookup_refresh(spark, odd_dir, store_dir)
    data_dir = land(
        list_prices=[price("2"), price(None, sku_name="A"), price(from_hour=None)]
    )
    refreshed_df = price_lookup_refresh(spark, data_dir, store_dir)
    assert values(refreshed_df, "list_price", "price_end_ms") == [(2, 0)]
    skipped_df = Store(spark, store_dir).read(SKIPPED_PRICES)
    assert values(skipped_df, "sku_name", "reason") == [
        ("A", "no_price"),
        ("JOBS", "no_start_time"),
    ]


def test_unfinished_run_cost_is_attributed_to_next_job_only_in_failure_report(
    spark, land
):
    data_dir = land(
        list_prices=[price()],
        billing_usage=[
            usage(0, "1", job="1"),
            usage(0, "10", job="2"),
            usage(0, "100", job="3"),
        ],
        job_run_timeline=[
            run_slice(0, 0.5, job="1"),
            run_slice(0, 0.25, job="2"),
            run_slice(0.25, 0.5, "FAILED", job="2"),
            run_slice(0, 0.5, job="3"),
        ],
    )
    assert values(
        job_costs.job_failure_cost(spark, data_dir), "job_id", "list_cost"
    ) == [("2", 21)]
    assert values(
        run_cost_by_result(spark, data_dir), "job_id", "result_state", "list_cost"
    ) == [
        ("1", None, 1),
        ("2", None, 10),
        ("3", None, 100),
    ]


@pytest.mark.parametrize(
    "query", [job_costs.run_repair_cost, run_cost_by_result, usage_export]
)
def test_results_match_sql_without_broadcast_joins_or_partition_coalescing(
    spark, odd_dir, configure, monkeypatch, query
):
    monkeypatch.setattr("meterwell.plans.billing.pricing.BROADCAST_PRICE_BYTES", 0)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "37",
        }
    )
    assert_matches_sql(
        query(spark, odd_dir), odd_dir, expected_sql.statement(query.__name__)
    )


def test_single_day_repair_refresh_preserves_earlier_cost_and_other_runs(
    spark, land, store_dir
):
    identity_fields = {"identity_metadata": {"run_as": "ann"}}
    data_dir = land(
        list_prices=[price()],
        billing_usage=[
            usage(-100, "5", **identity_fields),
            usage(-200, "7", run="old"),
        ],
        job_run_timeline=[run_slice(-100, -99.5, "FAILED")]
        + [run_slice(hour, hour + 0.5, "ERROR", run="old") for hour in (-200, -199)],
    )
    job_costs.run_repair_cost(spark, data_dir, store_dir, identity=True)
    land(
        billing_usage=[usage(1, "50")],
        job_run_timeline=[run_slice(1, 1.5, "SUCCEEDED")],
    )

    scope = BillingScope(Days(DAY_1, DAY_1))
    repairs_df = job_costs.run_repair_cost(
        spark, data_dir, store_dir, scope, identity=True
    )

    assert values(
        repairs_df, "run_id", "run_as", "list_cost", "repair_time_seconds"
    ) == [
        ("1", "ann", 5, 101 * 3600),
        ("old", None, 7, None),
    ]


def test_reexport_overwrites_only_the_selected_day_and_workspace(
    spark, land, store_dir
):
    def make_records(tag):
        return [
            usage(hour, workspace_id=workspace, record_id=f"{tag} {workspace} {hour}")
            for workspace in "ab"
            for hour in (0, 24)
        ]

    data_dir = land(billing_usage=make_records("early"))
    usage_export(spark, data_dir, store_dir)
    land(billing_usage=make_records("late"))
    exported_df = usage_export(
        spark, data_dir, store_dir, BillingScope(Days(DAY_2, DAY_2), ["b"])
    )
    expected = ["early a 0", "early a 24", "early b 0", "early b 24", "late b 24"]
    assert values(exported_df, "record_id") == [(record_id,) for record_id in expected]


def test_identity_adds_users_and_creators_to_usage(spark, land):
    data_dir = land(
        billing_usage=[
            usage(
                0,
                metadata={"cluster_id": "c", "warehouse_id": "h"},
                identity_metadata={"run_as": "ann"},
            )
        ],
        resource_list=[
            resource("c", "cluster", "shared", creator="bo", single_user_name="cy"),
            resource("h", "warehouse", "bi", creator="di"),
        ],
    )
    exported_df = usage_export(spark, data_dir, identity=True)
    assert values(exported_df, *sorted(USER_COLUMNS)) == [("bo", "cy", "ann", "di")]


def test_daily_run_is_idempotent_and_omits_identity_columns(spark, odd_dir, store_dir):
    first_result = values(daily_billing_run(spark, odd_dir, store_dir))
    single_day_scope = BillingScope(Days(DAY_1, DAY_1), ["w"])
    assert (
        values(daily_billing_run(spark, odd_dir, store_dir, single_day_scope))
        == first_result
    )
    assert values(daily_billing_run(spark, odd_dir, store_dir)) == first_result

    store = Store(spark, store_dir)
    costs_df = store.read(job_costs.JOB_COSTS)
    assert not USER_COLUMNS & {*costs_df.columns, *store.read(USAGE_EVENTS).columns}
    labels_df = costs_df.filter("workspace_id = 'w'").select(
        "query_id", "query_title", "workspace_url"
    )
    reports = (
        job_costs.PER_RUN,
        job_costs.PER_JOB,
        job_costs.FAILURES,
        job_costs.REPAIRS,
    )
    assert set(values(labels_df)) == {
        (r.query_id, r.title, "https://one.example") for r in reports
    }


def test_failed_report_is_logged_and_other_reports_still_run(spark, land, store_dir):
    data_dir = land(billing_usage=[usage(0)], list_prices=[price()])
    # Simulate a corrupt Parquet file.
    Path(data_dir, "job_run_timeline.parquet", "torn.parquet").write_text("not parquet")

    with pytest.raises(StepsFailed) as exc_info:
        daily_billing_run(spark, data_dir, store_dir)

    failed_steps = {job_costs.FAILURES.query_id, job_costs.REPAIRS.query_id}
    store = Store(spark, store_dir)
    assert set(exc_info.value.errors) == failed_steps
    assert {
        row.step for row in store.read(RUN_LOG).filter("error != ''").collect()
    } == failed_steps
    assert store.read(job_costs.JOB_COSTS).count() == 2


def test_invalid_billing_settings_are_rejected_before_any_write(
    spark, odd_dir, store_dir
):
    invalid_calls = [
        lambda: Days(DAY_2, DAY_1),
        lambda: Days(datetime(2025, 3, 25)),
        lambda: BillingScope(workspaces=[]),
        lambda: BillingScope(workspaces="w"),
        lambda: daily_billing_run(
            spark, odd_dir, store_dir, reports=["no_such_report"]
        ),
        lambda: daily_billing_run(spark, odd_dir, store_dir, identity="no"),
    ]
    for invalid_call in invalid_calls:
        with pytest.raises(InvalidSettings):
            invalid_call()
    assert not Path(store_dir).exists()


def test_upsert_ignores_late_arriving_older_job_version(spark, land, store_dir):
    data_dir = land(
        job_versions=[
            job_version(1, 100, "new"),
            job_version(2, 5, "first", job_id="2"),
        ]
    )
    job_definitions_upsert(spark, data_dir, store_dir)
    land(job_versions=[job_version(3, 50, "old"), job_version(4, 5, None, job_id="2")])
    for _ in range(2):
        current_df = job_definitions_upsert(spark, data_dir, store_dir, loads=1)
        assert values(current_df, "job_id", "name") == [("1", "new"), ("2", None)]


def test_late_corrections_are_applied_once_to_their_usage_date(spark, land, store_dir):
    data_dir = land(billing_usage=[usage(0, "5")])
    late_usage_merge(spark, data_dir, store_dir)
    late_date = DAY_1 + timedelta(days=20)
    land(
        billing_usage=[
            usage(0, "-5", record_type="RETRACTION", ingestion_date=late_date)
        ]
    )
    for load_ends in ([None], [DAY_1, DAY_2, late_date]):
        totals_df = late_usage_merge(spark, data_dir, store_dir, load_ends)
        actual = values(totals_df, "usage_date", "records", "quantity", "late_quantity")
        assert actual == [(DAY_1, 2, 0, -5)]


def test_ingestion_date_split_across_batches_is_fully_merged(spark, land, store_dir):
    def merge_batch(*records: dict) -> list[tuple]:
        totals_df = late_usage_merge(
            spark, land(billing_usage=list(records)), store_dir
        )
        return values(
            totals_df, "sku_name", "records", "quantity", "last_ingestion_date"
        )

    assert merge_batch(usage(0, "5"), usage(0, sku_name="SQL"))[0] == (
        "JOBS",
        1,
        5,
        DAY_1,
    )
    assert merge_batch(usage(1, "7"))[0] == ("JOBS", 2, 12, DAY_1)
    merge_batch(usage(2, "1"), usage(3, "2", ingestion_date=DAY_2))
    expected = [("JOBS", 5, 19, DAY_2), ("SQL", 1, 1, DAY_1)]
    assert merge_batch(usage(4, "4", ingestion_date=DAY_2)) == merge_batch() == expected


def test_daily_run_computes_cost_attribution_once_and_labels_usage_events(
    spark, land, store_dir, monkeypatch
):
    attribution_spy = Mock(wraps=job_costs.cost_of_results)
    monkeypatch.setattr(job_costs, "cost_of_results", attribution_spy)
    daily_billing_run(spark, land(billing_usage=[usage(0)]), store_dir)
    events_df = Store(spark, store_dir).read(USAGE_EVENTS)
    assert values(events_df, "query_id", "query_title") == [
        ("billing_usage", "Billable usage")
    ]
    assert attribution_spy.call_count == 1
