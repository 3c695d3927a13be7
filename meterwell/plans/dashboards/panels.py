"""Run dashboard panels and union their results into one DataFrame."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwell.functions.times import start_of_day
from meterwell.operators.report import Listing, Report
from meterwell.plans.dashboards.event_sources import EventSources
from meterwell.session import run_concurrently
from meterwell.settings import Days, require
from meterwell.sources.store import Store


@dataclass(frozen=True)
class Panel:
    """A report or listing, and the name of the event source that it reads."""

    source: str
    view: Report | Listing


def within(panels: Mapping[str, Panel], days: Days) -> dict[str, Panel]:
    """Apply `days` as the default time range for panels that do not define one."""
    since = days.first and start_of_day(days.first)
    until = days.last and start_of_day(days.last + timedelta(days=1))

    def with_default_range(view: Report | Listing) -> Report | Listing:
        return (
            view
            if view.since or view.until
            else replace(view, since=since, until=until)
        )

    return {
        title: Panel(panel.source, with_default_range(panel.view))
        for title, panel in panels.items()
    }


def run_panels(panels: Mapping[str, Panel], sources: EventSources) -> DataFrame:
    """Run all panels and return their results in long format, one row per measure value.

    `labels` is a JSON object of a report's facets or a listing's columns. `measure` and `value`
    hold the measure's name and numeric value, and are null for listing rows. `place` and
    `bucket_start` are null for panels without them.
    """
    require(bool(panels), "define at least one report")
    source_names = list(dict.fromkeys(panel.source for panel in panels.values()))
    source_dfs = run_concurrently(
        sources.spark,
        *(partial(_prepare_source, sources, name, panels) for name in source_names),
    )
    events_by_source = dict(zip(source_names, source_dfs))
    results = (
        _unpivot_panel_result(
            title, panel.view.run(events_by_source[panel.source]), panel.view
        )
        for title, panel in panels.items()
    )
    return reduce(DataFrame.unionByName, results)


def _prepare_source(
    sources: EventSources, name: str, panels: Mapping[str, Panel]
) -> DataFrame:
    """Read a source for its panels, materializing shared derived sources to avoid recomputation."""
    views = [panel.view for panel in panels.values() if panel.source == name]
    events = sources.read(name, Days.spanning(view.days for view in views))
    if len(views) == 1 or sources.is_stored(name):
        return events
    sql_text = " ".join(
        ["event_ms", *(expr for view in views for expr in view.expressions)]
    ).lower()
    referenced_columns = [
        column for column in events.columns if re.search(rf"\b{column}\b", sql_text)
    ]
    filtered_events = events.filter(" OR ".join(f"({view.where})" for view in views))
    return Store(sources.spark).replace(
        name, filtered_events.select(*referenced_columns)
    )


def _unpivot_panel_result(
    title: str, result: DataFrame, view: Report | Listing
) -> DataFrame:
    optional_columns = {"place": "int", "bucket_start": "timestamp_ntz"}
    value_columns = view.value_columns
    labels = ", ".join(
        f"`{name}`"
        for name in result.columns
        if name not in (*optional_columns, *value_columns)
    )
    stack_args = ", ".join(f"'{name}', double(`{name}`)" for name in value_columns)
    return result.withColumn("_title", F.lit(title)).selectExpr(
        "_title AS panel",
        *(
            name if name in result.columns else f"CAST(NULL AS {dtype}) AS {name}"
            for name, dtype in optional_columns.items()
        ),
        f"to_json(struct({labels}), map('ignoreNullFields', 'false')) AS labels",
        f"stack({len(value_columns) or 1}, {stack_args or 'string(NULL), double(NULL)'}) AS (measure, value)",
    )
