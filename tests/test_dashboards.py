import json
from functools import partial
from pathlib import Path

import pytest

from meterwell import expected_sql
from meterwell.catalog import all_queries
from meterwell.plans.collector import collect
from meterwell.plans.dashboards import standard
from meterwell.plans.dashboards.custom import custom_event_report, weekly_overview
from meterwell.plans.dashboards.event_sources import (
    DERIVED_SOURCES,
    OPEN_SOURCES,
    EventSources,
)
from meterwell.session import run_concurrently
from meterwell.settings import Collection, Days, InvalidSettings
from tests.comparing import assert_same_rows, run_sql
from tests.rows import values

DASHBOARDS = [
    "consumption",
    "job_cost",
    "query",
    "job_run",
    "dataflow",
    "spark",
    "cluster_health",
]
PANELS = {
    **{
        f"{name}_dashboard": getattr(standard, f"{name}_panels")()
        for name in DASHBOARDS
    },
    "custom_event_report": weekly_overview(),
}


@pytest.fixture(scope="module")
def figures(spark, sample_dir):
    """Return a function that gets a panel's sample-data rows, with labels flattened into keys."""

    def run_dashboard(name: str) -> list[dict]:
        return (
            all_queries()[name](spark, sample_dir, identity=True).toArrow().to_pylist()
        )

    results = dict(
        zip(
            PANELS,
            run_concurrently(spark, *(partial(run_dashboard, name) for name in PANELS)),
        )
    )
    return lambda dashboard, title: [
        {key: row[key] for key in ("place", "bucket_start")}
        | json.loads(row["labels"])
        | {key: row[key] for key in ("measure", "value")}
        for row in results[dashboard]
        if row["panel"] == title
    ]


@pytest.mark.parametrize(
    ("dashboard", "title", "measure", "query", "figure"),
    [
        ("job_cost", "top_spenders", "list_cost", "top_job_spenders", "list_cost"),
        ("job_cost", "costliest_jobs", "list_cost", "most_expensive_jobs", "list_cost"),
        ("job_cost", "outliers", "deviation", "run_cost_outliers", "deviation"),
        (
            "job_cost",
            "total",
            "list_cost",
            "consumption_period_comparison",
            "max(current_cost) FILTER (scope = 'jobs')",
        ),
        (
            "query",
            "headline",
            "finished",
            "ended_queries",
            "count_if(status = 'FINISHED')",
        ),
        ("query", "headline", "failed", "ended_queries", "count_if(status = 'FAILED')"),
        ("job_run", "open_runs", None, "open_job_runs", "NULL"),
    ],
)
def test_panels_match_equivalent_reports(
    figures, sample_dir, dashboard, title, measure, query, figure
):
    rows = figures(f"{dashboard}_dashboard", title)
    reference_sql = (
        f"SELECT ({figure})::DOUBLE AS value FROM ({expected_sql.statement(query)})"
    )
    actual = [{"value": row["value"]} for row in rows if row["measure"] == measure]
    assert_same_rows(actual, run_sql(sample_dir, reference_sql).to_pylist())


def test_every_event_source_has_event_ms_column(spark, odd_dir):
    sources = EventSources(spark, odd_dir)
    for name in [*DERIVED_SOURCES, *OPEN_SOURCES]:
        assert ("event_ms", "bigint") in sources.read(name).dtypes, name
    with pytest.raises(InvalidSettings):
        sources.read("no_such_source")


@pytest.fixture(scope="module")
def filled_store(spark, odd_dir, tmp_path_factory) -> str:
    store_dir = str(tmp_path_factory.mktemp("filled"))
    query_names = """cluster_log_table late_usage_merge job_definitions_upsert statement_rows_typed
        statement_row_rejects stream_query_feed stream_query_rates stream_warehouse_load""".split()
    run_concurrently(
        spark,
        partial(
            collect,
            spark,
            odd_dir,
            store_dir,
            Collection.covering(Days(), identity=True),
        ),
        partial(
            all_queries()["daily_billing_run"], spark, odd_dir, store_dir, identity=True
        ),
        *(
            partial(all_queries()[name], spark, odd_dir, store_dir)
            for name in query_names
        ),
    )
    return store_dir


@pytest.mark.parametrize(
    ("name", "identity"),
    [
        ("consumption", False),
        ("job_cost", True),
        ("query", False),
        ("cluster_health", False),
    ],
)
def test_dashboard_results_match_between_store_and_source_tables(
    spark, odd_dir, empty_dir, filled_store, tmp_path, name, identity
):
    for table in Path(empty_dir).iterdir():
        is_needed = table.stem in ("resource_list", "api_responses")
        (tmp_path / table.name).symlink_to(
            Path(odd_dir, table.name) if is_needed else table
        )
    dashboard = partial(all_queries()[f"{name}_dashboard"], spark, identity=identity)
    stored_df = dashboard(str(tmp_path), filled_store)
    derived_df = dashboard(odd_dir)
    assert_same_rows(stored_df.toArrow().to_pylist(), derived_df.toArrow().to_pylist())
