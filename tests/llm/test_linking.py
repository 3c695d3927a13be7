import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from meterwell.llm import linking
from meterwell.llm.linking import (
    NodeComparator,
    get_bucket_members,
    find_duplicate_nodes,
    union_find,
    with_both,
)
from meterwell.llm.scratch import ScratchDirectory
from tests.llm.texts import find_connected_components, cluster_by_similarity
from tests.rows import values


@pytest.fixture
def scratch(spark):
    with ScratchDirectory(spark) as scratch_dir:
        yield scratch_dir


def _non_root_assignments(root_by_node: dict) -> list[tuple]:
    return sorted((node, root) for node, root in root_by_node.items() if node != root)


def test_union_find_resolves_long_chains_in_any_order(spark, scratch):
    chain = random.Random(1).sample(range(1000), 120)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, 1000 + n) for n in range(50)),
        (-1, -1),
        (-2, -3),
    ] * 2
    roots_df = union_find(spark.createDataFrame(edges, "one long, other long"), scratch)
    assert values(roots_df) == _non_root_assignments(
        find_connected_components(set().union(*edges), edges)
    )


def _run_linking(
    spark, scratch, shingle_sets: dict[int, set], buckets_expr: str
) -> tuple[list[tuple], int]:
    """Return the (duplicate node, root) pairs at a Jaccard threshold of 0.8 and the comparison count."""
    rows = [(node, sorted(shingles)) for node, shingles in shingle_sets.items()]
    nodes_df = spark.createDataFrame(rows, "node long, shingles array<long>")
    nodes_df = scratch.table(
        nodes_df.selectExpr("*", "node AS first", f"{buckets_expr} AS buckets")
    )
    pair_counts = []

    def verify_pairs(pairs_df):
        pair_counts.append(pairs_df.count())
        shingle_args = "(one_shingles, other_shingles)"
        is_similar = f"size(array_intersect{shingle_args}) / size(array_union{shingle_args}) >= 0.8"
        return with_both(pairs_df, nodes_df, "shingles").filter(is_similar)

    comparator = NodeComparator(verify_pairs, F.col("shingles"), 0.8)
    duplicates_df = find_duplicate_nodes(
        get_bucket_members(nodes_df, scratch), nodes_df, comparator, scratch
    )
    return values(duplicates_df, "node", "first_of_group"), sum(pair_counts)


def test_groups_match_brute_force(spark, scratch, monkeypatch):
    monkeypatch.setattr(linking, "PIVOT_GROWTH", 8)
    rng = random.Random(2)
    shingle_sets = {
        node: set(rng.sample(range(20), rng.randint(4, 14))) for node in range(300)
    }
    shingle_sets |= {300: {30}, 301: set(range(30, 35)), 302: set(range(30, 34))}
    duplicates, _ = _run_linking(
        spark, scratch, shingle_sets, "array(-1 - node div 300)"
    )
    assert duplicates == _non_root_assignments(cluster_by_similarity(shingle_sets, 0.8))


def test_variants_near_threshold_need_few_comparisons(spark, scratch):
    rng = random.Random(3)

    def make_variant(node: int) -> set[int]:
        n_changed = (node + 11) % 12
        return {
            *rng.sample(range(50), 50 - n_changed),
            *range(100 * node, 100 * node + n_changed),
        }

    duplicates, n_comparisons = _run_linking(
        spark, scratch, {n: make_variant(n) for n in range(12, 3012)}, "array(-1L)"
    )
    assert duplicates == [
        (node, 13) for node in range(14, 3012) if (node + 11) % 12 <= 5
    ]
    assert n_comparisons < 3 * 3000


def test_shingles_unique_to_one_group_create_no_buckets(spark, scratch, monkeypatch):
    original_prefix_members = linking._prefix_members
    bucketed_nodes = set()

    def spy_prefix_members(sets_df, threshold):
        members_df = original_prefix_members(sets_df, threshold)
        bucketed_nodes.update(values(members_df, "node"))
        return members_df

    monkeypatch.setattr(linking, "_prefix_members", spy_prefix_members)
    shingle_sets = {node: set(range(10)) for node in range(20)}
    shingle_sets |= {node: {node} for node in range(20, 40)} | {
        40: {50, 51},
        41: {50, 51},
    }
    duplicates, _ = _run_linking(spark, scratch, shingle_sets, "array(-1L)")
    assert duplicates == _non_root_assignments(cluster_by_similarity(shingle_sets, 0.8))
    assert bucketed_nodes == {(40,), (41,)}


def test_two_node_bucket_is_compared_once(spark, scratch):
    shingle_sets = {0: {0}, 1: {1}, 2: {2, 3}, 3: {2, 3}}
    assert _run_linking(spark, scratch, shingle_sets, "array(-1 - node div 2)") == (
        [(3, 2)],
        2,
    )


def test_scratch_cleanup_deletes_tables_and_preserves_results(spark):
    with ScratchDirectory(spark) as scratch:
        scratch_df = scratch.table(spark.range(3))
        data_file = Path(scratch_df.inputFiles()[0].removeprefix("file:"))
        result_df = scratch.result(scratch_df)
        assert data_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert not data_file.exists() and result_df.count() == 3
