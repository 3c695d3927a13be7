"""Job scope settings. Times are always passed in explicitly, so every run is reproducible."""

from __future__ import annotations

from collections.abc import Collection as Names
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwell.functions.times import (
    datetime_to_epoch_ms,
    start_of_day,
    timedelta_to_ms,
    utc_literal,
)

# Default dates for jobs and reports.
DEFAULT_AS_OF = date(2025, 4, 7)
DEFAULT_NOW = datetime(2025, 4, 7)
DEFAULT_CURSOR = datetime(2025, 3, 25)

# Legacy tag keys from older deployments that are now event columns.
RETIRED_TAG_KEYS = (
    "workspacehost",
    "clusterid",
    "clustername",
    "isdrivernode",
    "isjobcluster",
)


class InvalidSettings(ValueError):
    """Raised for invalid settings, before any data is read or written."""


def require(condition: bool, message: str) -> None:
    if not condition:
        raise InvalidSettings(message)


def require_known(kind: str, values: Iterable[str], allowed: Names[str]) -> None:
    unknown = sorted(set(values) - set(allowed))
    require(
        not unknown,
        f"unknown {kind}: {', '.join(unknown)} (known: {', '.join(allowed)})",
    )


@dataclass(frozen=True)
class Collection:
    """Settings for one incremental feed run, from the previous run (`cursor`) to `now`.

    Naive datetimes are treated as UTC.

    Attributes:
        lag: Delay before data appears in a source. Query and dataflow windows are shifted back by
            this amount.
        lookback: Skip records that started, or were polled, more than this long before the cursor.
            It is relative to the cursor, so an outage of any length loses no data. None means
            unlimited.
        identity: Whether user names and creators are written.
        tags: Tags added to every event.
        replay: Exclude snapshots polled after `now`, to reproduce a past run.
    """

    cursor: datetime = DEFAULT_CURSOR
    now: datetime = DEFAULT_NOW
    lag: timedelta = timedelta(seconds=5)
    lookback: timedelta | None = None
    identity: bool = False
    tags: Mapping[str, str] = field(default_factory=dict)
    replay: bool = False

    def __post_init__(self) -> None:
        require(
            isinstance(self.cursor, datetime) and isinstance(self.now, datetime),
            "cursor and now must be datetimes",
        )
        require(self.cursor_ms <= self.now_ms, "the cursor lies after now")
        require(self.lag >= timedelta(0), "lag must not be negative")
        require(
            self.lookback is None or self.lookback > self.lag,
            "lookback must exceed the lag",
        )
        require(isinstance(self.identity, bool), "identity must be true or false")
        keys_and_values = [item for pair in self.tags.items() for item in pair]
        require(
            all(isinstance(item, str) for item in keys_and_values),
            "tags must map text to text",
        )

    @classmethod
    def covering(cls, days: Days, identity: bool = False) -> Collection:
        """Return a collection covering all of `days`, with inclusive or exclusive feed bounds."""
        return cls(
            start_of_day(days.first or date(1970, 1, 2)) - timedelta(milliseconds=1),
            start_of_day(days.last + timedelta(days=1) if days.last else date.max),
            lag=timedelta(0),
            identity=identity,
        )

    @property
    def cursor_ms(self) -> int:
        return datetime_to_epoch_ms(self.cursor)

    @property
    def now_ms(self) -> int:
        return datetime_to_epoch_ms(self.now)

    @property
    def lagged_cursor_ms(self) -> int:
        return self.cursor_ms - timedelta_to_ms(self.lag)

    @property
    def lagged_now_ms(self) -> int:
        return self.now_ms - timedelta_to_ms(self.lag)

    @property
    def horizon(self) -> datetime | None:
        """The earliest time in the lookback window, or None if the lookback is unlimited."""
        return self.lookback and self.cursor - self.lookback

    def within_lookback(self, start_ms: Column) -> Column:
        """Return a lookback predicate on the start time. Unknown times (null or 0) always pass."""
        if self.horizon is None:
            return F.lit(True)
        return (
            start_ms.isNull()
            | (start_ms == 0)
            | (start_ms >= datetime_to_epoch_ms(self.horizon))
        )

    def visible(self, snapshots: DataFrame) -> DataFrame:
        """Keep snapshots polled within the lookback, for feeds that do not filter by start time."""
        if self.horizon:
            snapshots = snapshots.filter(
                F.col("polled_at") >= utc_literal(self.horizon)
            )
        return self.polled_by_now(snapshots)

    def polled_by_now(self, snapshots: DataFrame) -> DataFrame:
        if self.replay:
            snapshots = snapshots.filter(F.col("polled_at") <= utc_literal(self.now))
        return snapshots


@dataclass(frozen=True)
class FeedTiming:
    """Per-feed overrides for the collection's `lookback` and `lag`."""

    lookback: timedelta | None
    lag: timedelta


def get_active_tags(tags: Mapping[str, str]) -> dict[str, str]:
    """Return the configured tags without the retired keys, sorted by key."""
    return {key: tags[key] for key in sorted(tags) if key not in RETIRED_TAG_KEYS}


@dataclass(frozen=True)
class Days:
    """An inclusive date range from `first` to `last`. None leaves that side unbounded."""

    first: date | None = None
    last: date | None = None

    def __post_init__(self) -> None:
        bounds = [day for day in (self.first, self.last) if day is not None]
        require(all(type(day) is date for day in bounds), "days must be dates")
        require(bounds == sorted(bounds), "the first day lies after the last")

    @classmethod
    def before(cls, as_of: date, num_days: int) -> Days:
        """Return the range of `num_days` full days before `as_of`."""
        return cls(as_of - timedelta(days=num_days), as_of - timedelta(days=1))

    @classmethod
    def period(cls, as_of: date | None, num_days: int | None) -> Days:
        """Like `before`, but with no start if `num_days` is None and no end if `as_of` is too."""
        require(
            as_of is not None or num_days is None,
            "a number of days needs an as-of date",
        )
        if num_days is not None:
            return cls.before(as_of, num_days)
        return cls(last=as_of and as_of - timedelta(days=1))

    @classmethod
    def spanning(cls, date_ranges: Iterable[Days]) -> Days:
        starts, ends = zip(
            *((date_range.first, date_range.last) for date_range in date_ranges)
        )
        return cls(
            None if None in starts else min(starts), None if None in ends else max(ends)
        )

    @property
    def is_one_day(self) -> bool:
        return self.first is not None and self.first == self.last

    def include(self, date_col: Column | str) -> Column:
        """Return a range predicate on `date_col` that Spark can use for partition pruning."""
        date_col = F.col(date_col) if isinstance(date_col, str) else date_col
        condition = F.lit(True) if self.first is None else date_col >= self.first
        return condition if self.last is None else condition & (date_col <= self.last)


@dataclass(frozen=True)
class BillingScope:
    """The days and workspaces that a billing job rebuilds. Defaults to all of them."""

    days: Days = Days()
    workspaces: Names[str] | None = None

    def __post_init__(self) -> None:
        if self.workspaces is not None:
            require(
                not isinstance(self.workspaces, str)
                and len(self.workspaces) > 0
                and all(isinstance(workspace, str) for workspace in self.workspaces),
                "workspaces must be a non-empty list of ids, or left out for all",
            )

    def includes_workspace(self) -> Column:
        workspace = F.col("workspace_id")
        return (
            workspace.isin(*self.workspaces)
            if self.workspaces
            else workspace.isNotNull()
        )
