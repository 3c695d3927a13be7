"""Build DuckDB queries that compute expected panel results from the feeds' reference SQL."""

from __future__ import annotations

import re

from meterwell.expected_sql import statement
from meterwell.functions.times import datetime_to_epoch_ms, timedelta_to_ms
from meterwell.operators.report import Listing, Report
from meterwell.plans.dashboards.panels import Panel

_SPARK_COMPAT_MACROS = """
    CREATE MACRO try_divide(a, b) AS a / nullif(b, 0);
    CREATE MACRO startswith(a, b) AS starts_with(a, b);
"""
_AGGREGATES = {
    "count": "count({of})",
    "sum": "sum({of})",
    "mean": "avg({of})",
    "max": "max({of})",
    "latest": "(max((at_ms, {of})) FILTER ({of} IS NOT NULL))[2]",
    "unique": "count(DISTINCT {of})",
    "rate": "count({of}) / {seconds}",
    "percentage": "100 * count({of}) / count(*)",
    "percentile": "quantile_cont({of}::DOUBLE, {fraction})",
}


def _source(name: str) -> str:
    """Return a source's SQL with the feeds' default time window widened to cover all events."""
    sql = statement(f"{name}_source")
    sql = re.sub(r"TIMESTAMP '2025-03-2[45][^']*'", "TIMESTAMP '1970-01-02'", sql)
    return re.sub(r"TIMESTAMP '2025-04-06[^']*'", "TIMESTAMP '9999-01-01'", sql)


def _extract_aliases(expressions) -> list[str]:
    return [expression.split(" AS ")[-1] for expression in expressions]


def _build_listing_sql(view: Listing) -> str:
    column_list = ", ".join(_extract_aliases(view.columns))
    tiebreakers = ", ".join(
        f"{name} NULLS FIRST" for name in _extract_aliases(view.columns)
    )
    rank_expr = (
        f"row_number() OVER (ORDER BY rank DESC NULLS LAST, {tiebreakers})"
        if view.limit
        else "NULL"
    )
    return f"""
        FROM (
            SELECT {rank_expr} AS place, NULL AS bucket_start, {column_list}, NULL AS measure, NULL AS value
            FROM (
                SELECT {view.rank_by} AS rank, {", ".join(view.columns)}
                FROM events WHERE {view.where}
            )
        )
        WHERE place IS NULL OR place <= {view.limit or 0}"""


def _build_report_sql(view: Report) -> str:
    since_ms = datetime_to_epoch_ms(view.since) if view.since else 0
    period_filter = (
        f"at_ms >= {since_ms} AND at_ms < {datetime_to_epoch_ms(view.until)}"
        if view.until
        else "true"
    )
    offsets_ms = {
        "": 0,
        **(
            {"earlier_": timedelta_to_ms(view.compare_with)}
            if view.compare_with
            else {}
        ),
    }
    bucket_expr = (
        f"at_ms - (at_ms - {since_ms}) % {timedelta_to_ms(view.bucket)}"
        if view.bucket
        else "NULL"
    )
    agg_exprs = {
        prefix
        + name: _AGGREGATES[measure.kind].format(
            of=f"if(shift = {offset_ms} AND ({measure.where}), {measure.of.replace('struct(', '(')}, NULL)",
            seconds=view.bucket and view.bucket.total_seconds(),
            fraction=measure.fraction,
        )
        for prefix, offset_ms in offsets_ms.items()
        for name, measure in view.measures.items()
    }
    facets = _extract_aliases(view.facets)
    group_keys = ", ".join(["everything", *facets])
    tiebreakers = ", ".join(f"{name} NULLS FIRST" for name in ["everything", *facets])
    sort_expr = next(iter(agg_exprs.values()))
    rank_expr = (
        f"row_number() OVER (ORDER BY {sort_expr} DESC NULLS LAST, {tiebreakers})"
        if view.top
        else "NULL"
    )
    output_exprs = {**{name: name for name in agg_exprs}, **(view.derived or {})}
    return f""",
        timed AS (
            SELECT *, 1 AS everything, event_ms + shift AS at_ms,
                {"".join(f"{facet}, " for facet in view.facets if " AS " in facet)}
            FROM events, unnest({list(offsets_ms.values())}) AS shifts(shift)
            WHERE ({view.where}) AND {period_filter}
        ),
        places AS (SELECT row({group_keys}) AS facets, {rank_expr} AS place FROM timed GROUP BY {group_keys})
        SELECT place, bucket_start, {"".join(f"{name}, " for name in facets)}
            unnest({list(output_exprs)}) AS measure,
            unnest([{", ".join(f"({expr})::DOUBLE" for expr in output_exprs.values())}]) AS value
        FROM (
            SELECT {group_keys}, epoch_ms(({bucket_expr})::BIGINT) AS bucket_start,
                {", ".join(f"{agg_expr} AS {name}" for name, agg_expr in agg_exprs.items())}
            FROM timed GROUP BY ALL
        )
        JOIN places ON facets IS NOT DISTINCT FROM row({group_keys})
        WHERE place IS NULL OR place <= {view.top or 0}"""


def build_panel_sql(panel: Panel) -> str:
    """Build SQL returning one row per value, like `run_panels` but with a column per label.

    Empty time buckets are not filled.
    """
    body = (
        _build_report_sql(panel.view)
        if isinstance(panel.view, Report)
        else _build_listing_sql(panel.view)
    )
    return f"{_SPARK_COMPAT_MACROS} WITH events AS MATERIALIZED ({_source(panel.source)}) {body}"
