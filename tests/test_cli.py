import json
from datetime import date

from meterwell.catalog import all_queries
from meterwell.cli import main
from meterwell.sources.store import Store
from tests.rows import job_run, price, query, usage, values


def test_list_prints_every_query(capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_queries()
    )


def test_billing_processes_the_requested_day(spark, land, store_dir):
    data_dir = land(billing_usage=[usage(0), usage(24)], list_prices=[price()])
    args = ["--last-day", "2025-03-25", "--reports", "jobs_cost_list_cost_per_job"]
    assert main(["billing", "--data", data_dir, "--store", store_dir, *args]) == 0
    assert values(Store(spark, store_dir).read("job_costs"), "usage_date") == [
        (date(2025, 3, 25),)
    ]


def test_collect_and_stream_write_to_the_store(spark, land, store_dir):
    path_args = ["--data", land(job_runs=[job_run(1, 5)]), "--store", store_dir]
    window_args = ["--first-cursor", "2025-03-25T00:00Z", "--now", "2025-03-25T00:01"]
    assert (
        main(
            [
                "collect",
                *path_args,
                *window_args,
                "--feeds",
                "job_run_feed",
                "--tags",
                "env=a=b",
            ]
        )
        == 0
    )
    assert values(Store(spark, store_dir).read("job_run_events"), "tags") == [
        ({"env": "a=b"},)
    ]
    assert main(["stream", "stream_job_run_feed", *path_args]) == 0


def test_query_accepts_as_of_date_and_writes_output(spark, land, tmp_path):
    data_dir = land(
        billing_usage=[usage(0, "1"), usage(24, "5")], list_prices=[price()]
    )
    output_dir = str(tmp_path / "result")
    args = ["--data", data_dir, "--as-of", "2025-03-26", "--output", output_dir]
    assert main(["query", "most_expensive_jobs", *args]) == 0
    assert values(spark.read.parquet(output_dir), "list_cost") == [(1,)]


def test_report_definitions_are_read_from_a_file(spark, land, tmp_path):
    data_dir = land(query_history=[query("a", 0, 2), query("b", 0, 4)])
    definitions_path = tmp_path / "reports.json"
    output_dir = str(tmp_path / "result")
    latency_report = {
        "measures": {"ms": {"kind": "mean", "of": "duration"}},
        "bucket": {"hours": 1},
    }
    definitions_path.write_text(
        json.dumps({"team's latency": {"source": "query_events", **latency_report}})
    )
    assert (
        main(
            [
                "report",
                str(definitions_path),
                "--data",
                data_dir,
                "--output",
                output_dir,
            ]
        )
        == 0
    )
    assert values(spark.read.parquet(output_dir), "panel", "value") == [
        ("team's latency", 3000.0)
    ]


def test_dashboard_filters_by_period_and_shows_user_names_only_with_identity_flag(
    spark, land, tmp_path
):
    def get_dashboard_users(*args: str) -> list[tuple]:
        output_dir = str(tmp_path / f"result-{len(args)}")
        path_args = ["--data", data_dir, "--output", output_dir]
        assert main(["query", "query_dashboard", *path_args, *args]) == 0
        metrics_df = spark.read.parquet(output_dir)
        metrics_df = metrics_df.filter(
            "panel = 'load_by_user' AND measure = 'executions'"
        )
        return values(metrics_df, "get_json_object(labels, '$.user_name')")

    seconds_per_year = 365 * 86_400
    end_times = {
        "last year": -seconds_per_year,
        "now": 1,
        "next year": seconds_per_year,
    }
    data_dir = land(
        query_history=[
            query(name, end, end, user_name=name) for name, end in end_times.items()
        ]
    )
    assert get_dashboard_users() == [(None,)] * 3
    assert get_dashboard_users(
        "--identity", "--as-of", "2026-03-26", "--days", "1"
    ) == [("next year",)]


def test_invalid_settings_exit_with_an_error_message(
    spark, empty_dir, store_dir, capsys
):
    assert (
        main(["collect", "--data", empty_dir, "--store", store_dir, "--feeds", "nope"])
        == 2
    )
    assert "unknown feeds: nope" in capsys.readouterr().err
    assert main(["query", "open_updates", "--data", store_dir]) == 2
    assert "Path does not exist" in capsys.readouterr().err
