"""Find connected components of similar sets from hash buckets, using only DataFrame operations.

Every similar pair in a bucket ends up connected, without enumerating all of the bucket's pairs:

1. Compare all members with one leader. This resolves buckets of two or of true near-duplicates.
2. If only a few members remain outside the bucket's largest component, compare them with the rest.
3. If many remain, as when similarities are close to the threshold, rebucket the members by their
   rarest shingles. This prefix filter (Xiao et al., 2008) has no false negatives, and prunes sets
   with too many unique shingles. Resolve the new buckets with a growing number of pivots.

Only members of different components are compared, and components are merged after every iteration.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwell.llm.scratch import ScratchDirectory
from meterwell.operators.joins import lookup_large, sieved, skew_join

# With at most this many members outside a bucket's largest component, compare them with all others.
OUTSIDER_THRESHOLD = 8
# Factor by which the number of pivots grows in each iteration.
PIVOT_GROWTH = 64

_MEMBER_COLUMNS = ("bucket", "node", "root", "size", "reach")
_ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class NodeComparator:
    """Defines how nodes are compared for similarity.

    Attributes:
        verify: Filters candidate node pairs (`one`, `other`) to those that are similar.
        shingles: A node's shingle set, as an array of distinct hashes.
        threshold: The Jaccard similarity below which `verify` always rejects a pair.
    """

    verify: Callable[[DataFrame], DataFrame]
    shingles: Column
    threshold: float


def get_bucket_members(nodes: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Return one row per `node` and shared `bucket`, with the bucket's `leader` and `n_members`."""
    exploded = nodes.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets = scratch.table(
        exploded.groupBy("bucket")
        .agg(F.min("node").alias("leader"), F.count("*").alias("n_members"))
        .filter("n_members > 1")
    )
    prefiltered = sieved(exploded, shared_buckets, "bucket")
    return scratch.table(
        prefiltered.join(shared_buckets.hint("shuffle_hash"), "bucket")
    )


def with_both(pairs: DataFrame, nodes: DataFrame, column: str) -> DataFrame:
    """Join a column of `nodes` to both sides of each pair, as `one_<column>` and `other_<column>`."""
    for side in ("one", "other"):
        values = nodes.select(
            F.col("node").alias(side), F.col(column).alias(f"{side}_{column}")
        )
        pairs = skew_join(pairs, values.hint("shuffle_hash"), [side], "inner")
    return pairs


def prefilter_pair_nodes(nodes: DataFrame, pairs: DataFrame) -> DataFrame:
    """Filter `nodes` to those in `pairs` without shuffling `nodes`. May keep false positives."""
    endpoints = pairs.selectExpr("one AS node").union(pairs.selectExpr("other AS node"))
    return sieved(nodes, endpoints, "node")


def find_duplicate_nodes(
    members: DataFrame,
    nodes: DataFrame,
    comparator: NodeComparator,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Find the nodes connected, directly or transitively, to a node with a smaller `first`.

    `members` comes from `get_bucket_members`, and `nodes` has a unique sort key `first` for each
    member. Returns `node`, `first` and `first_of_group`.
    """
    leader_pairs = members.filter("node != leader").selectExpr(
        "leader AS one", "node AS other"
    )
    roots = union_find(
        comparator.verify(leader_pairs.distinct()).select("one", "other"), scratch
    )

    unresolved = members.filter("n_members > 2")
    unbounded = unresolved.withColumns({"size": F.lit(0), "reach": F.lit(0)})
    flagged = scratch.table(_with_pivots(_with_roots(unbounded, roots), 0))
    rebucket_keys = flagged.filter("NOT is_last_turn").select("node", "root")
    rebucket_nodes = sieved(nodes, rebucket_keys, "node").join(
        rebucket_keys.distinct().hint("shuffle_hash"), "node"
    )
    sets = scratch.table(
        rebucket_nodes.select("node", "root", comparator.shingles.alias("shingles"))
    )
    members = flagged.filter("is_last_turn").select(*_MEMBER_COLUMNS)
    members = scratch.table(members.union(_prefix_members(sets, comparator.threshold)))

    for iteration in count():
        if members.isEmpty():
            break
        members = scratch.table(_with_pivots(members, PIVOT_GROWTH**iteration - 1))
        matches = comparator.verify(_generate_pivot_pairs(members))
        merged_roots = union_find(
            matches.selectExpr("one_root AS one", "other_root AS other"), scratch
        )
        roots = _update_roots(roots, merged_roots, scratch)
        remaining = members.filter("NOT is_pivot AND NOT is_last_turn").select(
            *_MEMBER_COLUMNS
        )
        members = scratch.table(_with_roots(remaining.drop("root"), roots))

    components = _with_roots(nodes.select("node", "first"), roots)
    first_per_component = components.groupBy("root").agg(
        F.min("first").alias("first_of_group")
    )
    components = skew_join(components, first_per_component, ["root"], "inner")
    return components.filter("first != first_of_group").drop("root")


def _with_roots(rows: DataFrame, roots: DataFrame) -> DataFrame:
    return skew_join(rows, roots, ["node"]).withColumn(
        "root", F.coalesce("root", "node")
    )


def _prefix_members(sets: DataFrame, threshold: float) -> DataFrame:
    """Bucket each set by every shingle that could be the rarest it shares with a matching set.

    All rarer shingles would then be unshared, which limits the matching set's size to `reach`.
    Candidates must have another `root`, so shingles found in only one component count as unshared.

    The bucket key packs the shingle's frequency with 40 hash bits, so ranking a set's shingles is
    a plain integer sort. Key collisions only produce extra candidate pairs.
    """
    sizes = sets.selectExpr("node", "root", "size(shingles) AS size").dropDuplicates(
        ["node"]
    )
    exploded = sets.selectExpr("node", "root", "explode(shingles) AS shingle")
    shingle_counts = (
        exploded.groupBy("shingle")
        .agg(
            F.count("*").alias("n_sets"),
            F.expr("min(root) != max(root) AS spans_groups"),
        )
        .filter("spans_groups")
    )
    bucket_key = F.expr(
        f"shiftright(xxhash64(shingle), 24) - shiftleft(least(n_sets, {2**22}), 40)"
    )
    max_overlap = F.col("n_commoner") + 1
    max_match_size = F.floor(
        max_overlap * (1 + threshold) / threshold - F.col("size") + _ROUNDING_TOLERANCE
    )
    return (
        skew_join(exploded, shingle_counts.hint("shuffle_hash"), ["shingle"], "inner")
        .groupBy("node")
        .agg(F.sort_array(F.collect_list(bucket_key)).alias("ranked"))
        .join(sizes.hint("shuffle_hash"), "node")
        .select(
            "node",
            "root",
            "size",
            F.posexplode_outer("ranked").alias("n_commoner", "bucket"),
        )
        .withColumn("reach", max_match_size)
        .filter(F.col("reach") >= threshold * F.col("size") - _ROUNDING_TOLERANCE)
        .select(*_MEMBER_COLUMNS)
    )


def _size_filter_expr(bounds: str, slack: str) -> str:
    """Build the SQL predicate for the size filter.

    Each side's `reach` must cover the other's size, so their slack (`reach - size`) sums to >= 0.
    """
    return f"reach >= {bounds}.size AND size <= {bounds}.reach AND {slack} + {bounds}.spare >= 0"


def _argmax_expr(node: str, score: str) -> str:
    """Build SQL for the top-scoring node, breaking ties by hash. A struct `max` would need a sort."""
    return f"max_by({node}, shiftleft(bigint({score}), 32) + hash({node}))"


def _find_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Find the buckets that span multiple components.

    Includes size bounds for all members and for those outside the largest component.
    """

    def aggregate_bounds(name: str) -> Column:
        agg_exprs = "min(size) AS size, max(reach) AS reach, max(spare) AS spare"
        return F.expr(f"struct({agg_exprs}) AS {name}")

    components = members.groupBy("bucket", "root").agg(
        F.count("*").alias("n"),
        F.min("size").alias("size"),
        F.max("reach").alias("reach"),
        F.expr("max(reach - size) AS spare"),
        F.expr(f"{_argmax_expr('node', 'reach - size')} AS central"),
    )
    buckets = components.groupBy("bucket").agg(
        F.sum("n").alias("n_members"),
        F.expr(f"struct(max(n) AS n, {_argmax_expr('root', 'n')} AS root) AS largest"),
        F.expr(f"{_argmax_expr('central', 'spare')} AS centre"),
        aggregate_bounds("everyone"),
    )
    return (
        lookup_large(components, buckets, ["bucket"], "inner")
        .filter("root != largest.root")
        .filter(_size_filter_expr("everyone", "spare"))
        .groupBy(*buckets.columns)
        .agg(aggregate_bounds("outsiders"))
    )


def _with_pivots(members: DataFrame, n_samples: int) -> DataFrame:
    """Keep the members that could still connect two components, and flag the next pivots.

    A bucket's pivots are the member with the most slack and about `n_samples` others, sampled by
    hash to avoid a sort. If at most `max(OUTSIDER_THRESHOLD, n_samples)` members are outside the
    largest component, they become the pivots instead and this is the bucket's last iteration.
    """
    members = members.select(*_MEMBER_COLUMNS)
    is_sampled = f"(hash(node) / {2**32} + 0.5) * n_members < {n_samples}"
    return (
        lookup_large(
            members, _find_multi_component_buckets(members), ["bucket"], "inner"
        )
        .withColumn("partners", F.expr("IF(root = largest.root, outsiders, everyone)"))
        .filter(_size_filter_expr("partners", "reach - size"))
        .selectExpr(
            *_MEMBER_COLUMNS,
            "root = largest.root AS in_largest",
            f"n_members - largest.n <= {max(OUTSIDER_THRESHOLD, n_samples)} AS is_last_turn",
            f"IF(is_last_turn, NOT in_largest, node = centre OR {is_sampled}) AS is_pivot",
        )
    )


def _generate_pivot_pairs(members: DataFrame) -> DataFrame:
    """Pair each pivot with the bucket members from other components that pass the size filter.

    `in_largest` is part of the join key, so no pairs are generated within the largest component.
    """
    pivots = members.filter("is_pivot").selectExpr(
        "bucket",
        "explode(IF(in_largest, array(false), array(false, true))) AS in_largest",
        "node AS one",
        *(f"{name} AS one_{name}" for name in ("root", "size", "reach")),
    )
    return (
        members.join(pivots.hint("merge"), ["bucket", "in_largest"])
        .filter("root != one_root AND (NOT is_pivot OR node > one)")
        .filter("size <= one_reach AND one_size <= reach")
        .selectExpr("one", "node AS other", "one_root", "root AS other_root")
        .distinct()
    )


def _update_roots(
    roots: DataFrame, merged_roots: DataFrame, scratch: ScratchDirectory
) -> DataFrame:
    """Apply the component merges in `merged_roots` to the node-to-root mapping `roots`."""
    if merged_roots.isEmpty():
        return roots
    joined = skew_join(
        roots, merged_roots.selectExpr("node AS root", "root AS new_root"), ["root"]
    )
    return scratch.table(
        joined.selectExpr("node", "nvl(new_root, root) AS root").union(merged_roots)
    )


def union_find(pairs: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Map each non-root `node` in `pairs` to its `root`, the smallest node in its component.

    Each iteration attaches a node's other parents to its smallest one (union) and moves every
    pointer to its grandparent (path splitting), which halves the length of long chains.
    """
    edges = pairs.filter("one != other").selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS root"
    )
    while True:
        edges = scratch.table(edges.distinct())
        if _is_star_forest(edges):
            return edges
        parents = edges.groupBy("node").agg(F.min("root").alias("parent"))
        reparented = skew_join(edges, parents, ["node"], "inner").selectExpr(
            "IF(root = parent, node, root) AS node", "parent AS root"
        )
        edges = skew_join(
            reparented, parents.withColumnRenamed("node", "root"), ["root"]
        ).selectExpr("node", "nvl(parent, root) AS root")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents or is both a child and a parent."""
    return (
        edges.selectExpr("stack(2, node, true, root, false) AS (node, is_child)")
        .groupBy("node")
        .agg(F.expr("any(is_child) AND count(*) > 1 AS unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
