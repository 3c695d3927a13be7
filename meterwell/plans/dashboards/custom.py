"""User-defined reports, specified in Python or in a JSON file."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from meterwell.functions.times import start_of_day
from meterwell.operators import report
from meterwell.operators.report import Listing, Measure, Report
from meterwell.plans.dashboards.event_sources import EventSources
from meterwell.plans.dashboards.panels import Panel, run_panels, within
from meterwell.settings import DEFAULT_AS_OF, Days, InvalidSettings

_DAY = timedelta(days=1)
_WEEK = timedelta(weeks=1)


def weekly_overview(as_of: date = DEFAULT_AS_OF) -> dict[str, Panel]:
    """Return one report per event type, as a starting point for custom dashboards."""
    week_bounds = {"since": start_of_day(as_of) - _WEEK, "until": start_of_day(as_of)}
    return {
        "costliest_skus": Panel(
            "priced_usage",
            Report(
                {
                    "list_cost": report.total("list_cost"),
                    "workspaces": report.unique("workspace_id"),
                },
                facets=["sku_name"],
                **week_bounds,
                compare_with=_WEEK,
                top=5,
            ),
        ),
        "run_outcomes": Panel(
            "job_run_events",
            Report(
                {
                    "runs": report.count(),
                    "unsuccessful_percent": report.percentage(
                        "termination_code != 'SUCCESS'"
                    ),
                },
                where="event = 'complete'",
                facets=["trigger_type"],
                bucket=_DAY,
                **week_bounds,
                fill_gaps=True,
            ),
        ),
        "update_durations": Panel(
            "update_events",
            Report(
                {
                    "mean_ms": report.mean("duration"),
                    "latest_ms": report.latest("duration"),
                },
                where="event = 'complete'",
                facets=["pipeline_name"],
            ),
        ),
        "busiest_warehouses": Panel(
            "query_events",
            Report(
                {
                    "per_second": report.per_second(),
                    "slowest_ms": report.max_measure("duration"),
                },
                facets=["warehouse_name"],
                bucket=_DAY,
                top=3,
            ),
        ),
        "stage_durations": Panel(
            "spark_stage_events",
            Report(
                {
                    "stages": report.count(),
                    "p90_ms": report.percentile("duration", 0.9),
                },
                where="event = 'complete'",
                facets=["status", "job_id IS NOT NULL AS launched_by_job"],
            ),
        ),
    }


def custom_event_report(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    panels: Mapping[str, Panel] | None = None,
    as_of: date | None = None,
    days: int | None = None,
    identity: bool = False,
) -> DataFrame:
    """Run user-defined reports over any event sources and return one row per measure value.

    A report with no time range defaults to the `days` days before `as_of`, or otherwise to all time.
    """
    panels = weekly_overview(as_of or DEFAULT_AS_OF) if panels is None else panels
    sources = EventSources(spark, data_dir, store_dir, identity)
    return run_panels(within(panels, Days.period(as_of, days)), sources)


def panels_from_json(definitions: Mapping[str, Mapping[str, Any]]) -> dict[str, Panel]:
    """Build panels from parsed JSON that maps each title to a `source` and report or listing fields.

    Timestamps are ISO 8601 strings; `bucket` and `compare_with` are objects such as `{"days": 1}`.
    """
    try:
        return {title: _parse_panel(**fields) for title, fields in definitions.items()}
    except (TypeError, ValueError) as error:
        raise InvalidSettings(f"cannot read the report definitions: {error}") from error


def _parse_panel(source: str, **fields: Any) -> Panel:
    if "measures" not in fields:
        return Panel(source, Listing(**fields))
    parsers = {
        "measures": lambda measures: {
            name: Measure(**spec) for name, spec in measures.items()
        },
        "since": datetime.fromisoformat,
        "until": datetime.fromisoformat,
        "bucket": lambda duration: timedelta(**duration),
        "compare_with": lambda duration: timedelta(**duration),
    }
    parsed_fields = fields | {
        name: parsers[name](fields[name]) for name in fields.keys() & parsers
    }
    return Panel(source, Report(**parsed_fields))
