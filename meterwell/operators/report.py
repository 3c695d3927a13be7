"""User-defined reports over any event table.

Reports are declarative: a filter, measures, facets, a time bucket, a period, a comparison period
and a top-N limit on groups. Conditions and values are written as Spark SQL expressions.

    Report(
        {"queries": count(), "error_percent": percentage("is_error")},
        facets=["warehouse_name"],
        bucket=timedelta(hours=1),
        top=10,
    ).run(query_events)
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwell.functions.times import (
    DAY_MS,
    floor_to,
    datetime_to_epoch_ms,
    timedelta_to_ms,
    utc_timestamp,
)
from meterwell.operators.quantiles import narrow_to_percentile
from meterwell.operators.ranking import top
from meterwell.settings import Days, require, require_known

# Default bucket origin when a report has no `since`, chosen so that weeks begin on Monday.
_FIRST_MONDAY_MS = 4 * DAY_MS

# `value` is null for rows that a measure excludes, and `counted` is true for rows in its period.
_AGGREGATES = {
    "count": "count({value})",
    "sum": "sum({value})",
    "mean": "avg(double({value}))",
    "min": "min({value})",
    "max": "max({value})",
    "latest": "max(nvl2({value}, struct(_at_ms, {value} AS value), NULL)).value",
    "unique": "count(DISTINCT {value})",
    "approx_unique": "approx_count_distinct({value}, 0.02)",
    "rate": "count({value}) / {seconds}D",
    "percentage": "try_divide(100 * count({value}), count_if({counted}))",
    "percentile": "percentile({value}, {fraction}D)",
    "approx_percentile": "percentile_approx({value}, {fraction}D)",
}
_ZERO_WHEN_EMPTY = {"count", "sum", "unique", "approx_unique", "rate"}


@dataclass(frozen=True)
class Measure:
    """An aggregate of the expression `of` over the rows matching `where`. Nulls are ignored.

    Kinds are `count`, `sum`, `mean`, `min`, `max`, `latest` (by event time, then the greater
    value), `unique`, `approx_unique`, `rate` (rows per second), `percentage` (of the group's rows),
    and `percentile` and `approx_percentile`, which require a `fraction`.
    """

    kind: str
    of: str = "1"
    where: str = "true"
    fraction: float | None = None

    def __post_init__(self) -> None:
        require_known("measure", [self.kind], _AGGREGATES)
        require(
            not self.kind.endswith("percentile")
            or (self.fraction is not None and 0 <= self.fraction <= 1),
            "a percentile needs a fraction from 0 to 1",
        )


def count(where: str = "true") -> Measure:
    return Measure("count", where=where)


def total(expr: str) -> Measure:
    return Measure("sum", expr)


def mean(expr: str) -> Measure:
    return Measure("mean", expr)


def max_measure(expr: str) -> Measure:
    return Measure("max", expr)


def latest(expr: str) -> Measure:
    return Measure("latest", expr)


def unique(expr: str) -> Measure:
    return Measure("unique", expr)


def per_second(where: str = "true") -> Measure:
    return Measure("rate", where=where)


def percentage(where: str) -> Measure:
    return Measure("percentage", where=where)


def percentile(expr: str, fraction: float) -> Measure:
    return Measure("percentile", expr, fraction=fraction)


def _get_day_range(
    since: datetime | None, until: datetime | None, shift_ms: int = 0
) -> Days:
    def epoch_ms_to_date(ms: int) -> date:
        return date(1970, 1, 1) + timedelta(days=ms // DAY_MS)

    start_date = since and epoch_ms_to_date(datetime_to_epoch_ms(since) - shift_ms)
    return Days(start_date, until and epoch_ms_to_date(datetime_to_epoch_ms(until) - 1))


def _in_time_range(
    event_ms: Column, since: datetime | None, until: datetime | None, shift_ms: int
) -> Column:
    meets_start = (
        event_ms >= datetime_to_epoch_ms(since) - shift_ms if since else F.lit(True)
    )
    return (
        meets_start & (event_ms < datetime_to_epoch_ms(until) - shift_ms)
        if until
        else meets_start
    )


@dataclass(frozen=True)
class Report:
    """A report that aggregates events by facet and time bucket.

    Attributes:
        facets: Column names, or expressions ending in `AS name`. Nulls form their own groups.
        bucket: The time bucket width. Adds the `bucket_start` column.
        since, until: The period's inclusive start and exclusive end.
        compare_with: Adds `earlier_<measure>` for the period and buckets shifted back by this much.
        top: Keeps the top N facet groups by the first measure over the whole period, and ranks
            them in the `place` column.
        fill_gaps: Emits a row for every group and every bucket in the period.
        derived: Additional columns, as expressions over the measures.
        time: The event time in epoch milliseconds. Only evaluated when needed.
    """

    measures: Mapping[str, Measure]
    where: str = "true"
    facets: Sequence[str] = ()
    bucket: timedelta | None = None
    since: datetime | None = None
    until: datetime | None = None
    compare_with: timedelta | None = None
    top: int | None = None
    fill_gaps: bool = False
    derived: Mapping[str, str] | None = None
    time: str = "event_ms"

    def __post_init__(self) -> None:
        is_bounded = self.since is not None and self.until is not None
        kinds = self._kinds()
        require(bool(kinds), "a report needs a measure")
        require(
            not is_bounded or self.since < self.until, "since must lie before until"
        )
        require(
            self.bucket is None or timedelta_to_ms(self.bucket) > 0,
            "a bucket must have a length",
        )
        require(
            is_bounded or not self.compare_with, "compare_with needs since and until"
        )
        require(
            min(self._shifts().values()) == 0, "compare_with must point to the past"
        )
        is_bucketed = self.bucket is not None
        require(
            not self.fill_gaps or (is_bounded and is_bucketed),
            "fill_gaps needs a bucket and period",
        )
        require(
            "rate" not in kinds or is_bounded or is_bucketed,
            "a rate needs a bucket or a period",
        )
        require(self.top is None or self.top > 0, "top must be positive")
        require(self.top is None or bool(self.facets), "top needs facets")

    @property
    def value_columns(self) -> list[str]:
        """The output columns other than `place`, the facets and `bucket_start`."""
        return [*self._measures_by_column(), *(self.derived or {})]

    @property
    def expressions(self) -> list[str]:
        """All SQL expressions evaluated against the events."""
        measure_exprs = (
            expr
            for measure in self.measures.values()
            for expr in (measure.of, measure.where)
        )
        return [self.time, self.where, *self.facets, *measure_exprs]

    @property
    def days(self) -> Days:
        """The UTC date range of `event_ms` that covers every event the report needs."""
        if self.time != "event_ms":
            return Days()
        return _get_day_range(self.since, self.until, max(self._shifts().values()))

    def run(self, events_df: DataFrame) -> DataFrame:
        df = self._rows(events_df)
        keys = ["_facets", *(["_bucket_ms"] if self.bucket else [])]
        group_keys = keys if self.facets or self.bucket else []
        result_df = self._aggregate(df, group_keys, self._measures_by_column())
        if self.fill_gaps:
            result_df = self._without_gaps(result_df)
        if self.top:
            result_df = self._top_groups(result_df, df)
        return result_df.select(
            *(["place"] if self.top else []),
            *(["_facets.*"] if self.facets else []),
            *(
                [utc_timestamp("_bucket_ms").alias("bucket_start")]
                if self.bucket
                else []
            ),
            *self._measures_by_column(),
            *(F.expr(expr).alias(name) for name, expr in (self.derived or {}).items()),
        )

    def _kinds(self) -> set[str]:
        return {measure.kind for measure in self.measures.values()}

    def _shifts(self) -> dict[str, int]:
        """Return each period's backward shift in milliseconds, keyed by its column prefix."""
        return {
            "": 0,
            **(
                {"earlier_": timedelta_to_ms(self.compare_with)}
                if self.compare_with
                else {}
            ),
        }

    def _measures_by_column(self) -> dict[str, tuple[Measure, int]]:
        return {
            prefix + name: (measure, shift_ms)
            for prefix, shift_ms in self._shifts().items()
            for name, measure in self.measures.items()
        }

    def _rows(self, events_df: DataFrame) -> DataFrame:
        """Return one row per event and matching period, shifting comparison events forward."""
        needs_time = (
            self.bucket or self.since or self.until or "latest" in self._kinds()
        )
        event_ms = F.expr(self.time if needs_time else "0L")
        period_filters = {
            shift_ms: _in_time_range(event_ms, self.since, self.until, shift_ms)
            for shift_ms in self._shifts().values()
        }
        df = events_df.filter(self.where).filter(reduce(or_, period_filters.values()))
        shifts = F.array_compact(
            F.array(*(F.when(period_filters[ms], ms) for ms in period_filters))
        )
        df = df.withColumn(
            "_shift", F.explode(shifts) if self.compare_with else F.lit(0)
        )
        facets = F.struct(*map(F.expr, self.facets or ["true AS everything"]))
        df = df.withColumns({"_at_ms": event_ms + F.col("_shift"), "_facets": facets})
        if not self.bucket:
            return df
        origin_ms = datetime_to_epoch_ms(self.since) if self.since else _FIRST_MONDAY_MS
        return df.withColumn(
            "_bucket_ms",
            floor_to(F.col("_at_ms") - origin_ms, timedelta_to_ms(self.bucket))
            + origin_ms,
        )

    def _aggregate(
        self,
        df: DataFrame,
        keys: Sequence[str],
        measures: Mapping[str, tuple[Measure, int]],
    ) -> DataFrame:
        duration = self.bucket or (
            self.since and self.until and self.until - self.since
        )
        aggregates = []
        for name, (measure, shift_ms) in measures.items():
            in_period = f"_shift = {shift_ms}"
            value_expr = f"IF({in_period} AND ({measure.where}), {measure.of}, NULL)"
            if measure.kind == "percentile":
                df = narrow_to_percentile(
                    df, keys, value_expr, measure.fraction, f"_near_{name}"
                )
                value_expr = f"`_near_{name}`"
            agg_expr = _AGGREGATES[measure.kind].format(
                value=value_expr,
                counted=in_period,
                seconds=duration and duration.total_seconds(),
                fraction=measure.fraction,
            )
            aggregates.append(F.expr(agg_expr).alias(name))
        return df.groupBy(*keys).agg(*aggregates)

    def _without_gaps(self, result_df: DataFrame) -> DataFrame:
        first_ms = datetime_to_epoch_ms(self.since)
        last_ms = datetime_to_epoch_ms(self.until) - 1
        bucket_starts = (
            f"sequence({first_ms}L, {last_ms}L, {timedelta_to_ms(self.bucket)}L)"
        )
        if self.facets:
            groups_df = result_df.select("_facets").distinct()
        else:
            groups_df = result_df.sparkSession.sql(
                "SELECT struct(true AS everything) AS _facets"
            )
        grid_df = groups_df.selectExpr(
            "_facets", f"explode({bucket_starts}) AS _bucket_ms"
        )
        zero_filled_cols = {
            name: F.zeroifnull(name)
            for name, (measure, _) in self._measures_by_column().items()
            if measure.kind in _ZERO_WHEN_EMPTY
        }
        return grid_df.join(result_df, ["_facets", "_bucket_ms"], "left").withColumns(
            zero_filled_cols
        )

    def _top_groups(self, result_df: DataFrame, df: DataFrame) -> DataFrame:
        name, rank_measure = next(iter(self._measures_by_column().items()))
        order = [F.desc(name), "_facets"]
        if not self.bucket:
            return top(result_df, order, self.top)
        top_groups_df = top(
            self._aggregate(df, ["_facets"], {name: rank_measure}), order, self.top
        )
        return result_df.join(top_groups_df.select("_facets", "place"), "_facets")


@dataclass(frozen=True)
class Listing:
    """A listing of the top `limit` individual events by `rank_by`, ranked in the `place` column.

    `columns` are names or expressions ending in `AS name`. By default the latest events come first,
    and ties are broken by the listed columns. If `limit` is None, all events are returned, unsorted
    and unranked. `since` and `until` filter on `event_ms`, as in `Report`.
    """

    columns: Sequence[str]
    where: str = "true"
    rank_by: str = "event_ms"
    limit: int | None = 100
    since: datetime | None = None
    until: datetime | None = None

    def __post_init__(self) -> None:
        require(bool(self.columns), "a listing needs columns")
        require(self.limit is None or self.limit > 0, "limit must be positive")

    @property
    def value_columns(self) -> list[str]:
        return []

    @property
    def expressions(self) -> list[str]:
        return [self.rank_by, self.where, *self.columns]

    @property
    def days(self) -> Days:
        return _get_day_range(self.since, self.until)

    def run(self, events_df: DataFrame) -> DataFrame:
        in_period = _in_time_range(F.col("event_ms"), self.since, self.until, 0)
        df = events_df.filter(self.where).filter(in_period)
        if self.limit is None:
            return df.selectExpr(*self.columns)
        df = df.selectExpr(f"{self.rank_by} AS _rank", *self.columns)
        output_cols = df.columns[1:]
        return top(df, [F.desc("_rank"), *output_cols], self.limit).select(
            "place", *output_cols
        )
