import random
import statistics
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from meterwell.operators import report
from meterwell.operators.report import Listing, Measure, Report
from meterwell.plans.dashboards.custom import panels_from_json
from meterwell.settings import Days, InvalidSettings
from tests.comparing import assert_same_rows
from tests.rows import at, ms, values

MINUTE = timedelta(minutes=1)


@pytest.fixture
def events(spark):
    def build_events(*rows):
        event_rows = [(ms(seconds), team, value) for seconds, team, value in rows]
        return spark.createDataFrame(
            event_rows, "event_ms bigint, team string, value bigint"
        )

    return build_events


def test_all_measures_by_facet_bucket_and_period_match_brute_force(events):
    rng = random.Random(9)
    rows = [
        (
            rng.randrange(-200, 400),
            rng.choice(["a", "b", None]),
            rng.choice([None, *range(9)]),
        )
        for _ in range(900)
    ]
    brute_force = {
        report.count("value > 4"): lambda samples, row_count: sum(
            x > 4 for x in samples
        ),
        report.total("value"): lambda samples, row_count: sum(samples),
        report.mean("value"): lambda samples, row_count: statistics.fmean(samples),
        Measure("min", "value"): lambda samples, row_count: min(samples),
        report.max_measure("value"): lambda samples, row_count: max(samples),
        report.latest("value"): lambda samples, row_count: samples[-1],
        report.unique("value"): lambda samples, row_count: len(set(samples)),
        Measure("approx_unique", "value"): lambda samples, row_count: len(set(samples)),
        report.per_second(): lambda samples, row_count: row_count / 60,
        report.percentage("value > 4"): lambda samples, row_count: 100
        * sum(x > 4 for x in samples)
        / row_count,
        report.percentile("value", 0.9): lambda samples, row_count: float(
            np.quantile(samples, 0.9)
        ),
        Measure(
            "approx_percentile", "value", fraction=1
        ): lambda samples, row_count: max(samples),
    }
    measures = {measure.kind: measure for measure in brute_force}
    result_df = Report(
        measures,
        "value IS DISTINCT FROM 3",
        ["team"],
        MINUTE,
        at(10),
        at(250),
        2 * MINUTE,
    ).run(events(*rows))

    expected = defaultdict(dict)
    for team in ("a", "b", None):
        for start in range(10, 250, 60):
            for prefix, window_start in (("", start), ("earlier_", start - 120)):
                bucket_rows = [
                    (s, v)
                    for s, t, v in rows
                    if t == team and v != 3 and 0 <= s - window_start < 60
                ]
                samples = [
                    value
                    for _, value in sorted(
                        row for row in bucket_rows if row[1] is not None
                    )
                ]
                for measure, compute in brute_force.items():
                    expected[team, at(start)][prefix + measure.kind] = compute(
                        samples, len(bucket_rows)
                    )
    assert_same_rows(
        [row.asDict() for row in result_df.collect()],
        [
            {"team": team, "bucket_start": start, **metrics}
            for (team, start), metrics in expected.items()
        ],
    )


def test_top_groups_are_ranked_over_the_full_period_and_gaps_are_filled(events):
    events_df = events((0, None, 4), (130, None, 4), (0, "spike", 7), (70, "small", 1))
    measures = {"total": report.total("value"), "mean": report.mean("value")}
    series_report = Report(
        measures, "true", ["team"], MINUTE, at(0), at(180), top=1, fill_gaps=True
    )
    assert values(series_report.run(events_df)) == [
        (1, None, at(0), 4, 4.0),
        (1, None, at(60), 0, None),
        (1, None, at(120), 4, 4.0),
    ]


def test_weekly_buckets_start_on_monday_and_empty_input_counts_zero(events):
    measures = {"events": report.count()}
    weekly_report = Report(
        measures, bucket=timedelta(weeks=1), derived={"twice": "2 * events"}
    )
    assert values(weekly_report.run(events((0, "a", 1)))) == [(at(-86_400), 1, 2)]
    assert values(Report(measures).run(events())) == [(0,)]


def test_report_date_range_covers_current_and_comparison_periods():
    measures = {"events": report.count()}
    comparison = Report(
        measures, since=at(0), until=at(86_400), compare_with=timedelta(hours=1)
    )
    assert comparison.days == Days(date(2025, 3, 24), date(2025, 3, 25))
    open_ended = Report(measures, since=at(0))
    assert Days.spanning([comparison.days, open_ended.days]) == Days(date(2025, 3, 24))


def test_listing_returns_latest_events_first(events):
    listing = Listing(["upper(team) AS name"], where="value > 0", limit=2)
    events_df = events((1, "a", 1), (2, "c", 1), (2, "b", 1), (3, "d", 0))
    assert values(listing.run(events_df)) == [(1, "B"), (2, "C")]


@pytest.mark.parametrize(
    "definition",
    [
        {"measures": {}},
        {"measures": {"n": {"kind": "median"}}},
        {"measures": {"n": {"kind": "percentile", "of": "duration"}}},
        {"measures": {"n": {"kind": "rate"}}},
        {"measures": {"n": {"kind": "count"}}, "compare_with": {"days": 1}},
        {"measures": {"n": {"kind": "count"}}, "top": 3},
        {"measures": {"n": {"kind": "count"}}, "fill_gaps": True},
        {"measures": {"n": {"kind": "count"}}, "colour": "red"},
        {"columns": []},
    ],
)
def test_invalid_definitions_are_rejected(definition):
    with pytest.raises(InvalidSettings):
        panels_from_json({"mine": {"source": "query_events", **definition}})


def test_listing_supports_unlimited_rows_and_time_range(events):
    events_df = events(*((second, "a", second) for second in range(300)))
    unlimited_listing = Listing(["value"], limit=None, since=at(10), until=at(290))
    assert values(unlimited_listing.run(events_df)) == [
        (second,) for second in range(10, 290)
    ]
    with pytest.raises(InvalidSettings, match="top list"):
        Listing(["value"], limit=10**9).run(events_df)
