"""Test the skew-resistant operators against brute-force reference implementations."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterwell.operators import ordered
from meterwell.operators.components import connected_components
from meterwell.operators.joins import (
    null_safe_semi_join,
    null_safe_anti_join,
    lookup,
    lookup_by_distinct_keys,
)
from meterwell.operators.lifecycle import build_lifecycle_events, find_open_entities
from meterwell.operators.quantiles import narrow_to_percentile
from meterwell.operators.ranges import count_points_in_ranges
from meterwell.operators.ranking import top, top_n_per_group
from tests.rows import values


@pytest.fixture(scope="module")
def readings() -> list[tuple]:
    rng = random.Random(1)
    return [
        (key, step, rng.choice([None] * 9 + [rng.randint(-9, 9)]))
        for key, count in (("hot", 300), ("small", 9), ("single", 1))
        for step in sorted(rng.sample(range(-200, 400), count))
    ]


@pytest.mark.parametrize("backwards", [False, True])
@pytest.mark.parametrize("inclusive", [False, True])
@pytest.mark.parametrize("even_blocks", [False, True])
def test_running_aggregates_cross_block_boundaries(
    spark, configure, readings, backwards, inclusive, even_blocks
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.createDataFrame(readings, "key string, step bigint, value bigint")
    result_df = ordered.running(
        ordered.with_global_position(df, ["key", "step"]) if even_blocks else df,
        {
            name: getattr(ordered, name)("value")
            for name in ("total", "greatest", "nearest")
        },
        keys=["key"],
        order=["position" if even_blocks else "step"],
        block=F.expr("block" if even_blocks else "floor(step / 7)"),
        backwards=backwards,
        inclusive=inclusive,
    )
    expected = []
    seen = {key: [] for key, _, _ in readings}
    for key, step, value in reversed(readings) if backwards else readings:
        current = [] if value is None else [value]
        window = seen[key] + current if inclusive else seen[key]
        expected.append(
            (key, step, sum(window), max(window, default=None), (window or [None])[-1])
        )
        seen[key] = seen[key] + current
    assert values(result_df, "key", "step", "total", "greatest", "nearest") == sorted(
        expected
    )


def test_with_previous_row_handles_block_boundaries_and_null_keys(spark, readings):
    readings = [
        (None if key == "small" else key, step, value) for key, step, value in readings
    ]
    df = spark.createDataFrame(readings, "key string, step bigint, value bigint")
    result_df = ordered.with_previous_row(
        df,
        ["step", "value"],
        keys=["key"],
        order=["step"],
        block=F.expr("floor(step / 7)"),
    )
    expected, previous_by_key = set(), {}
    for key, step, value in readings:
        expected.add((key, step, previous_by_key.get(key)))
        previous_by_key[key] = (step, value)
    assert set(values(result_df, "key", "step", "previous")) == expected


@pytest.mark.parametrize("fraction", [0.0, 0.5, 0.9, 1.0])
def test_narrowing_preserves_exact_percentile_and_reduces_cardinality(spark, fraction):
    rng = np.random.default_rng(3)
    groups = {
        None: rng.lognormal(size=20_000),
        "edge": rng.normal(size=200),
        "few": [1.0, 5.0],
    }
    df = spark.createDataFrame(
        [(key, float(value)) for key, group in groups.items() for value in group],
        "key string, value double",
    )
    narrowed_df = narrow_to_percentile(
        df, ["key"], "value", fraction, "near", accuracy=100
    )
    result_df = narrowed_df.groupBy("key").agg(
        F.percentile("near", fraction), F.count_distinct("near")
    )
    for key, percentile, distinct_count in result_df.collect():
        assert percentile == pytest.approx(
            np.quantile(groups[key], fraction), rel=1e-12
        )
        assert distinct_count <= 0.08 * len(groups[key]) + 2


def test_counts_points_in_overlapping_ranges(spark):
    rng = random.Random(5)
    points = [
        (rng.choice("ab"), rng.randint(-50, 300), detail) for detail in range(200)
    ]
    ranges = [
        (key, owner, rng.randint(-80, 330), rng.randint(-80, 330))
        for owner in range(80)
        for key in rng.sample("abc", 2)
    ]
    result_df = count_points_in_ranges(
        spark.createDataFrame(
            [*ranges, (None, 0, 0, 9), ("a", 0, None, 9)],
            "key string, owner int, low int, high int",
        ),
        spark.createDataFrame(
            [*points, (None, 5, 0)], "key string, at int, detail int"
        ),
        ["key"],
        block_width=16,
    )
    points_by_owner = {}
    for key, owner, low, high in ranges:
        if low <= high:
            matches = [
                (pos, detail)
                for k, pos, detail in points
                if k == key and low <= pos <= high
            ]
            points_by_owner.setdefault(owner, []).extend(matches)
    assert values(result_df) == [
        (owner, len(matches), min(matches, default=None))
        for owner, matches in points_by_owner.items()
    ]


@pytest.mark.parametrize("batch_edges", [3, 500_000])
def test_connected_components_of_chain_star_and_random_graphs(
    spark, configure, batch_edges
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    rng = random.Random(2)
    chain = rng.sample(range(2**62, 2**62 + 500), 60)
    graphs = {
        "chain": list(zip(chain, chain[1:])),
        "hub": [(50, node) for node in range(100)],
        "random": [(rng.randrange(-40, 40), rng.randrange(-40, 40)) for _ in range(50)],
        "pair": [(1, 2), (2, 1)],
    }
    expected = []
    for graph, edges in graphs.items():
        components = {node: {node} for edge in edges for node in edge}
        for src, dst in edges:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
        expected += [
            (graph, node, min(members))
            for node, members in components.items()
            if node > min(members)
        ]

    rows = [(graph, *edge) for graph, edges in graphs.items() for edge in edges]
    edges = spark.createDataFrame(rows, "graph string, node bigint, parent bigint")
    assert values(connected_components(edges, batch_edges)) == sorted(expected)


@pytest.mark.parametrize("screened_from", [0, 2**70])
def test_semi_and_anti_joins_match_null_keys(spark, monkeypatch, screened_from):
    monkeypatch.setattr(
        "meterwell.operators.joins.SCREENED_HISTORY_BYTES", screened_from
    )
    left_df = spark.createDataFrame(
        [(None, 1), ("a", 2), ("b", 3)], "key string, value int"
    )
    right_df = spark.createDataFrame([(None,), (None,), ("a",)], "key string")
    assert values(null_safe_semi_join(left_df, right_df, ["key"])) == [
        (None, 1),
        ("a", 2),
    ]
    assert values(null_safe_anti_join(left_df, right_df, ["key"])) == [("b", 3)]


def test_lookup_by_distinct_keys_matches_sequential_lookups(spark):
    facts_df = spark.createDataFrame(
        [
            (1, None, "x"),
            (1, None, "y"),
            (None, 1, "z"),
            (None, None, "n"),
            (2, 1, "m"),
        ],
        "a int, b int, payload string",
    )

    def add_names(df):
        with_a_df = lookup(df, spark.sql("SELECT 1 AS a, 'one' AS a_name"), ["a"])
        return lookup(with_a_df, spark.sql("SELECT 1 AS b, 'uno' AS b_name"), ["b"])

    columns = ("payload", "a", "b", "a_name", "b_name")
    result_df = lookup_by_distinct_keys(facts_df, ["a", "b"], add_names)
    assert values(result_df, *columns) == values(add_names(facts_df), *columns)


def test_start_events_omit_outcome_and_identify_open_entities(spark):
    entities_df = spark.createDataFrame(
        [
            ("both", 1, 2, "ok"),
            ("open", 1, None, ""),
            ("old", None, 2, "ok"),
            ("", None, None, ""),
        ],
        "id string, began int, ended int, status string",
    )
    events_df = build_lifecycle_events(
        entities_df,
        start_at=F.col("began"),
        complete_at=F.col("ended"),
        outcome=["status"],
    )
    assert values(events_df, "id", "event", "event_ms", "status") == [
        ("both", "complete", 2, "ok"),
        ("both", "start", 1, None),
        ("old", "complete", 2, "ok"),
        ("open", "start", 1, None),
    ]
    assert values(find_open_entities(events_df, ["id"]), "id") == [("open",)]


def test_top_n_results_include_rank(spark):
    df = spark.range(100).selectExpr("id", "id % 2 AS parity")
    assert values(top(df, [F.desc("id")], 2), "place", "id") == [(1, 99), (2, 98)]
    assert values(top_n_per_group(df, ["parity"], ["id"], 1), "place", "id") == [
        (1, 0),
        (1, 1),
    ]
    with pytest.raises(ValueError, match="windowGroupLimitThreshold"):
        top_n_per_group(df, ["parity"], ["id"], 1_000_000)
