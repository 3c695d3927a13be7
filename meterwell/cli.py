"""Command-line interface; see `python -m meterwell --help`. Scheduling is left to the caller."""

from __future__ import annotations

import argparse
import inspect
import json
import sys
from collections.abc import Sequence
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from meterwell.catalog import all_queries
from meterwell.plans.billing.daily_run import OPTIONAL_REPORTS, daily_billing_run
from meterwell.plans.collector import FEEDS, collect
from meterwell.plans.dashboards.custom import custom_event_report, panels_from_json
from meterwell.plans.logs.table import collect_log_files
from meterwell.plans.spark_apps.response_collection import collect_response_files
from meterwell.plans.steps import StepsFailed
from meterwell.session import build_session
from meterwell.settings import (
    BillingScope,
    Collection,
    Days,
    InvalidSettings,
    FeedTiming,
    require,
)
from meterwell.sources.response_files import ingest_response_files
from meterwell.sources.tables import read_table
from meterwell.streaming.runner import TriggerConfig


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return 0 on success, 1 if a step failed or 2 for invalid settings or paths."""
    options = _build_parser().parse_args(argv)
    try:
        options.run(options)
    except (AnalysisException, InvalidSettings, StepsFailed) as error:
        print(f"meterwell: {error}", file=sys.stderr)
        return 1 if isinstance(error, StepsFailed) else 2
    return 0


def _get_or_create_session(options: argparse.Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(master=options.master)


def _utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _parse_tag(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _parse_timing(text: str) -> tuple[str, FeedTiming]:
    feed, durations = _parse_tag(text)
    lookback, lag = map(_parse_seconds, durations.split(","))
    return feed, FeedTiming(lookback or None, lag)


def _list_queries(_options: argparse.Namespace) -> None:
    for name, query in all_queries().items():
        print(f"{name:30} {inspect.getdoc(query).splitlines()[0]}")


def _run_billing(options: argparse.Namespace) -> None:
    last_day = options.last_day or _utc_now().date() - timedelta(days=1)
    scope = BillingScope(
        Days(options.first_day or last_day, last_day), options.workspaces
    )
    daily_billing_run(
        _get_or_create_session(options),
        options.data,
        options.store,
        scope,
        options.reports,
        options.identity,
    )


def _run_collect(options: argparse.Namespace) -> None:
    now = options.now or _utc_now()
    collection = Collection(
        cursor=options.first_cursor or now,
        now=now,
        lag=options.lag,
        lookback=options.lookback or None,
        identity=options.identity,
        tags=dict(options.tags),
        replay=options.now is not None,
    )
    spark = _get_or_create_session(options)
    timings = dict(options.timing)
    collect(
        spark,
        options.data,
        options.store,
        collection,
        options.feeds,
        options.overlap,
        timings,
    )


def _run_samples(options: argparse.Namespace) -> None:
    spark = _get_or_create_session(options)
    now = _utc_now()
    resources = read_table(spark, options.data, "resource_list")
    collection = Collection(now, now, tags=dict(options.tags))
    collect_response_files(spark, options.files, resources, options.store, collection)


def _run_logs(options: argparse.Namespace) -> None:
    spark = _get_or_create_session(options)
    resources = read_table(spark, options.data, "resource_list")
    collect_log_files(spark, options.files, resources, options.store)


def _run_ingest(options: argparse.Namespace) -> None:
    outcomes = ingest_response_files(
        _get_or_create_session(options), options.data, options.store
    )
    outcomes.groupBy("endpoint", "outcome").count().show()


def _run_stream(options: argparse.Namespace) -> None:
    trigger = TriggerConfig(every=options.every)
    all_queries()[options.name](
        _get_or_create_session(options), options.data, options.store, trigger
    )


def _get_query_params(options: argparse.Namespace) -> dict[str, object]:
    """Return the query parameters that were set on the command line."""
    params = {name: getattr(options, name) for name in ("as_of", "days", "identity")}
    params["store_dir"] = options.store
    return {name: value for name, value in params.items() if value is not None}


def _run_query(options: argparse.Namespace) -> None:
    query = all_queries()[options.name]
    params = _get_query_params(options)
    unknown = sorted(params.keys() - inspect.signature(query).parameters)
    require(not unknown, f"{options.name} takes no {', '.join(unknown)}")
    _write_or_show(
        query(_get_or_create_session(options), options.data, **params), options
    )


def _run_report(options: argparse.Namespace) -> None:
    panels = panels_from_json(
        json.loads(options.definitions.read_text(encoding="utf-8"))
    )
    spark = _get_or_create_session(options)
    _write_or_show(
        custom_event_report(
            spark, options.data, panels=panels, **_get_query_params(options)
        ),
        options,
    )


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.rows, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "meterwell", description="Platform cost and telemetry jobs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="list all queries").set_defaults(
        run=_list_queries
    )

    def add_command(
        name: str, handler, summary: str, writes_tables: bool
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--data", required=True, help="folder of the landed input"
        )
        subparser.add_argument(
            "--store",
            required=writes_tables,
            help="folder of the tables that jobs write",
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        if not writes_tables:
            subparser.add_argument(
                "--output", help="write the result to this new Parquet folder"
            )
            subparser.add_argument(
                "--rows", type=int, default=20, help="rows to print otherwise"
            )
            subparser.add_argument(
                "--as-of", type=date.fromisoformat, help="the day after the period"
            )
            subparser.add_argument("--days", type=int, help="the length of the period")
            subparser.add_argument("--identity", action=argparse.BooleanOptionalAction)
        return subparser

    billing = add_command(
        "billing",
        _run_billing,
        "refresh prices, usage and job costs",
        writes_tables=True,
    )
    billing.add_argument(
        "--first-day", type=date.fromisoformat, help="default: the last day"
    )
    billing.add_argument(
        "--last-day", type=date.fromisoformat, help="default: yesterday, in UTC"
    )
    billing.add_argument("--workspaces", nargs="+", metavar="ID", help="default: all")
    billing.add_argument(
        "--reports", nargs="*", default=list(OPTIONAL_REPORTS), metavar="ID"
    )

    collector = add_command(
        "collect", _run_collect, "run the feeds from their cursors", writes_tables=True
    )
    collector.add_argument(
        "--now", type=datetime.fromisoformat, help="replay a past moment"
    )
    collector.add_argument(
        "--first-cursor", type=datetime.fromisoformat, help="default: now"
    )
    collector.add_argument("--feeds", nargs="+", default=list(FEEDS), metavar="FEED")
    collector.add_argument(
        "--lag", type=_parse_seconds, default=Collection.lag, metavar="SECONDS"
    )
    collector.add_argument(
        "--lookback",
        type=_parse_seconds,
        default="86400",
        metavar="SECONDS",
        help="0 for no limit",
    )
    collector.add_argument(
        "--overlap",
        type=_parse_seconds,
        default="600",
        metavar="SECONDS",
        help="longest landing delay",
    )
    collector.add_argument(
        "--timing",
        nargs="+",
        type=_parse_timing,
        default=[],
        metavar="FEED=LOOKBACK,LAG",
    )
    for subparser in (billing, collector):
        subparser.add_argument(
            "--identity", action="store_true", help="write user names and creators"
        )

    samples = add_command(
        "samples",
        _run_samples,
        "take samples from new response files",
        writes_tables=True,
    )
    logs = add_command(
        "logs",
        _run_logs,
        "take records from new and grown log files",
        writes_tables=True,
    )
    for subparser in (samples, logs):
        subparser.add_argument("files", help="folder of the raw files")
    for subparser in (collector, samples):
        subparser.add_argument(
            "--tags", nargs="+", type=_parse_tag, default=[], metavar="KEY=VALUE"
        )

    add_command(
        "ingest", _run_ingest, "load landed JSON response files", writes_tables=True
    )

    stream_names = [name for name in all_queries() if name.startswith("stream_")]
    stream = add_command(
        "stream", _run_stream, "run a streaming job", writes_tables=True
    )
    stream.add_argument("name", choices=stream_names, metavar="NAME")
    stream.add_argument(
        "--every", type=_parse_seconds, metavar="SECONDS", help="keep running"
    )

    query = add_command("query", _run_query, "run one query", writes_tables=False)
    query.add_argument("name", choices=all_queries(), metavar="NAME")

    report = add_command(
        "report", _run_report, "run reports defined in a JSON file", writes_tables=False
    )
    report.add_argument("definitions", type=Path)
    return parser
