"""Joins that handle skewed keys and tables that may be too large to broadcast."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterwell.operators.sizes import estimate_size_bytes, hint_merge_unless_small

SCREENED_HISTORY_BYTES = 256 * 2**20
MAX_PREFILTER_KEYS = 1_000_000
MAX_IN_LIST_VALUES = 200
SIEVE_WORDS = 2**19


def lookup(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `facts` to a dimension table that has one row per key.

    Every dimension here grows with the platform, so it is broadcast only while it is small in
    memory, and shuffled otherwise.
    """
    return skew_join(facts, hint_merge_unless_small(dimension), keys, how)


def skew_join(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join with the strategy left to Spark, which suits a small result derived from a large table.

    In a shuffle join, AQE splits a skewed key across tasks, but only if both sides are shuffled
    specifically for this join and no downstream step relies on their partitioning. A dimension just
    aggregated by the same key, or a later grouping by it, would disable skew handling. Adding a
    hash column to the join keys gives the join its own partitioning.
    """
    hash_expr = f"hash(CAST({keys[0]} AS string)) AS _digest"
    joined = facts.selectExpr("*", hash_expr).join(
        dimension.selectExpr("*", hash_expr), [*keys, "_digest"], how
    )
    return joined.drop("_digest")


def lookup_large(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a `lookup` that never broadcasts, for a dimension exploded from arrays or ranges.

    Spark's size estimate ignores the rows added by exploding, so it is not a safe upper bound.
    """
    return skew_join(facts, dimension.hint("merge"), keys, how)


def lookup_by_distinct_keys(
    facts: DataFrame, keys: Sequence[str], enrich_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the equivalent of `enrich_fn(facts)`, where `enrich_fn` runs several lookups on `keys`.

    The lookups run on the distinct key combinations, so a wide fact table is shuffled once rather
    than once per lookup.
    """
    composite_key = F.struct(*keys)
    enriched_keys = enrich_fn(facts.select(*keys).distinct()).withColumn(
        "_keys", composite_key
    )
    joined = lookup_large(
        facts.withColumn("_keys", composite_key), enriched_keys.drop(*keys), ["_keys"]
    )
    return joined.drop("_keys")


def sieved(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Prefilter `rows` with a Bloom filter of the `key` values in `wanted`, without shuffling `rows`.

    All matching rows are kept, along with some false positives. The filter is a broadcast
    single-hash bitmap of at most `SIEVE_WORDS` longs. More keys raise the false positive rate
    rather than that size limit: about 25% at ten million keys.
    """
    hash_expr = f"xxhash64(`{key}`)"
    word_index = F.expr(f"pmod({hash_expr}, {SIEVE_WORDS})")
    bit_mask = F.expr(f"shiftleft(1L, int({hash_expr} >>> 58))")
    bitmap = wanted.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    is_set = (word_index == F.col("_word")) & (bit_mask.bitwiseAND(F.col("_bits")) != 0)
    return rows.join(F.broadcast(bitmap), is_set, "left_semi")


def build_pushdown_filter(batch: DataFrame, column: str) -> Column:
    """Build an IN or BETWEEN predicate for data skipping that covers `column`'s values in `batch`."""
    distinct_values = (
        batch.select(column).distinct().limit(MAX_IN_LIST_VALUES + 1).collect()
    )
    if len(distinct_values) <= MAX_IN_LIST_VALUES:
        return F.col(column).isin([value for (value,) in distinct_values])
    return F.col(column).between(*batch.agg(F.min(column), F.max(column)).first())


def null_safe_semi_join(
    history: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of a large `history` whose key is in `batch`. Nulls compare equal."""
    return _filter_by_key_presence(
        _prefilter_history(history, batch, keys), batch, keys, "left_semi"
    )


def null_safe_anti_join(
    batch: DataFrame, history: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `batch` whose key is not in a large `history`. Nulls compare equal."""
    return _filter_by_key_presence(
        batch, _prefilter_history(history, batch, keys), keys, "left_anti"
    )


def _prefilter_history(
    history: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter a large history by the batch's key hashes during the scan to reduce shuffle volume.

    This broadcasts eight bytes per batch key, and is skipped if the batch is too large.
    """
    if (
        estimate_size_bytes(history) < SCREENED_HISTORY_BYTES
        or batch.count() > MAX_PREFILTER_KEYS
    ):
        return history
    key_hash = F.xxhash64(*keys)
    batch_hashes = batch.select(key_hash.alias("_wanted")).distinct()
    return history.join(
        F.broadcast(batch_hashes), key_hash == F.col("_wanted"), "left_semi"
    )


def _filter_by_key_presence(
    rows: DataFrame, other_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    other_keys = other_df.selectExpr(
        *(f"`{key}` AS `_other_{key}`" for key in keys)
    ).distinct()
    join_condition = " AND ".join(f"`{key}` <=> `_other_{key}`" for key in keys)
    return rows.join(
        hint_merge_unless_small(other_keys, judged_by=other_df),
        F.expr(join_condition),
        how,
    )
