"""Mix sources to target weights, as shards of fixed-length token blocks.

Each source's documents are concatenated in pseudorandom order and split into blocks. Each shard
samples a multinomial block count per source from the sources' remaining quotas, so shard
composition varies randomly while the token totals match the targets exactly. A source's n-th draw
selects the block at position n of a keyed permutation, with a new key for each epoch. Blocks are
sampled without replacement within an epoch, without ever shuffling or collecting a list of blocks.

Tokens are delimited by ASCII whitespace. A null or blank text has no tokens and is never sampled.
Null is treated as a regular source. Every row counts, including duplicates and rows with a null id.
The mix depends only on the rows and the seed, not on row order or partitioning. A long text spans
as many blocks as it needs, other columns are ignored, and an empty corpus produces no blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import cycle, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwell.llm.corpus import read_corpus, tokenize_words
from meterwell.llm.words import splitmix64
from meterwell.operators.ordered import running, total
from meterwell.session import checkpoint_dataframe

# The plan has one row per source and is broadcast, so exceeding this limit raises an error.
MAX_SOURCES = 100_000

_DOCUMENTS_PER_RANGE = 16_384
_SHARDS_PER_TASK = 64
_FEISTEL_ROUNDS = 6

# Maps the source names, sorted by code point with None last, to their weights.
WeightFunction = Callable[[Sequence[str | None]], Sequence[float]]


@dataclass(frozen=True)
class MixConfig:
    """The size and layout of a mix.

    Attributes:
        total_share: Token budget of the mix, as a multiple of the corpus token count.
        max_epochs: Maximum passes over a source. Any shortfall is redistributed to other sources.
    """

    total_share: float = 1.5
    max_epochs: float = 2.0
    block_tokens: int = 1024
    shard_blocks: int = 1024
    seed: int = 0


class MixResult(NamedTuple):
    """The result of `mix_sources`.

    Attributes:
        documents: `doc_id`, `source`, `size`, `offset` in its source, `source_size` and `target`.
        blocks: `shard`, `slot`, `source`, `epoch`, `block`, `n_tokens`, `text` (the tokens, joined
            by spaces) and `spans`. Each span maps `length` tokens of `doc_id`, from document offset
            `start`, to block offset `at`. Only the last block of a source's epoch can be partial.
    """

    documents: DataFrame
    blocks: DataFrame


def compute_capped_targets(
    sizes: np.ndarray, weights: np.ndarray, recipe: MixConfig
) -> np.ndarray:
    """Allocate tokens by weight, redistributing the excess until no source exceeds its cap."""
    limits = recipe.max_epochs * sizes * (weights > 0)
    capped = weights <= 0
    while not capped.all():
        budget = recipe.total_share * sizes.sum() - limits[capped].sum()
        targets = np.where(capped, limits, budget * weights / weights[~capped].sum())
        if (targets <= limits).all():
            return targets
        capped |= targets > limits
    return limits


def permute_indices(
    indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Map each index through the permutation of `range(size)` selected by its key.

    Uses a Feistel network over the next power of four, with cycle walking until the result is in
    range. Out-of-range indices are returned unchanged.
    """
    results = indices.astype(np.uint64)
    sizes = sizes.astype(np.uint64)
    half_bits = np.ceil(np.log2(np.maximum(sizes, 2)) / 2).astype(np.uint64)
    pending = np.flatnonzero(results < sizes)
    while len(pending):
        bits, key = half_bits[pending], keys[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left = results[pending] >> bits
        right = results[pending] & mask
        for _ in range(_FEISTEL_ROUNDS):
            key = splitmix64(key)
            left, right = right, left ^ (splitmix64(right + key) & mask)
        results[pending] = left << bits | right
        pending = pending[results[pending] >= sizes[pending]]
    return results.astype(np.int64)


def _sample_capped_multinomial(
    random: np.random.Generator, n_slots: int, quotas: np.ndarray
) -> np.ndarray:
    """Sample counts in proportion to `quotas`, resampling any draws that exceed a quota."""
    counts = np.zeros_like(quotas)
    while n_unfilled := n_slots - counts.sum():
        remaining = quotas - counts
        counts += np.minimum(
            random.multinomial(n_unfilled, remaining / remaining.sum()), remaining
        )
    return counts


def _sample_slots(
    batches: Iterator[pa.RecordBatch],
    n_tasks: int,
    sizes: np.ndarray,
    wanted: np.ndarray,
    recipe: MixConfig,
) -> Iterator[pa.RecordBatch]:
    """Yield the slots of every `n_tasks`-th shard. Source quotas are split evenly across tasks."""
    block_tokens = recipe.block_tokens
    epoch_blocks = -(-sizes // block_tokens)
    n_draws = _count_required_draws(sizes, wanted, block_tokens)
    # Stagger by source so that the remainders of small sources are not all assigned to one task.
    stagger = np.arange(len(sizes)) % n_tasks
    for task in (task for batch in batches for task in batch["id"].to_pylist()):
        next_draw, end_draw = (
            (n_draws * boundary + stagger) // n_tasks for boundary in (task, task + 1)
        )
        shard = task
        while (quotas := end_draw - next_draw).any():
            rng = np.random.default_rng([recipe.seed, shard])
            counts = _sample_capped_multinomial(
                rng, min(recipe.shard_blocks, quotas.sum()), quotas
            )
            source = np.repeat(np.arange(len(sizes)), counts)
            draw = (
                np.arange(len(source))
                + (next_draw - np.cumsum(counts) + counts)[source]
            )
            epoch, index = np.divmod(draw, epoch_blocks[source])
            keys = splitmix64(source << 32 | epoch) + np.uint64(recipe.seed)
            epoch_tokens = np.minimum(
                sizes[source], wanted[source] - epoch * sizes[source]
            )
            yield pa.record_batch(
                {
                    "shard": np.full(len(source), shard),
                    "slot": rng.permutation(len(source)),
                    "source_no": source,
                    "epoch": epoch,
                    "block": permute_indices(
                        index, sizes[source] // block_tokens, keys
                    ),
                    "n_tokens": np.minimum(
                        epoch_tokens - index * block_tokens, block_tokens
                    ),
                }
            )
            next_draw = next_draw + counts
            shard = shard + n_tasks


def _count_required_draws(
    sizes: np.ndarray, wanted: np.ndarray, block_tokens: int
) -> np.ndarray:
    full_epochs, remainder = np.divmod(wanted, np.maximum(sizes, 1))
    return full_epochs * -(-sizes // block_tokens) + -(-remainder // block_tokens)


def _build_slots(
    spark: SparkSession, sizes: np.ndarray, targets: np.ndarray, recipe: MixConfig
) -> DataFrame:
    target_tokens = np.rint(targets).astype(np.int64)
    n_draws = _count_required_draws(sizes, target_tokens, recipe.block_tokens).sum()
    n_tasks = max(math.ceil(n_draws / (_SHARDS_PER_TASK * recipe.shard_blocks)), 1)
    return spark.range(n_tasks, numPartitions=n_tasks).mapInArrow(
        partial(
            _sample_slots,
            n_tasks=n_tasks,
            sizes=sizes,
            wanted=target_tokens,
            recipe=recipe,
        ),
        "shard long, slot long, source_no long, epoch long, block long, n_tokens long",
    )


def _pack_blocks(docs_with_offsets: DataFrame, block_tokens: int) -> DataFrame:
    """Split each source's concatenated documents into blocks of `block_tokens` tokens."""
    first_block, last_block = (
        F.expr(f"({pos}) div {block_tokens}") for pos in ("offset", "offset + size - 1")
    )
    relative_offset = F.col("offset") - F.col("block") * block_tokens
    span_words = F.slice(
        "words", (F.col("start") + 1).cast("int"), F.col("length").cast("int")
    )
    return (
        docs_with_offsets.withColumn("words", tokenize_words("text"))
        .withColumn(
            "block",
            F.explode(F.when(F.col("size") > 0, F.sequence(first_block, last_block))),
        )
        .withColumn("at", F.greatest(relative_offset, F.lit(0)))
        .withColumn("start", F.col("at") - relative_offset)
        .withColumn(
            "length",
            F.least(F.col("size") - F.col("start"), block_tokens - F.col("at")),
        )
        .withColumn("piece", F.array_join(span_words, " "))
        .groupBy("source_no", "block")
        .agg(
            F.any_value("source").alias("source"),
            F.expr(
                "sort_array(collect_list(struct(at, doc_id, start, length))) AS spans"
            ),
            F.expr(
                "array_join(sort_array(collect_list(struct(at, piece))).piece, ' ') AS text"
            ),
        )
    )


def mix_sources(
    docs: DataFrame, weight_fn: WeightFunction, recipe: MixConfig = MixConfig()
) -> MixResult:
    """Mix `docs` (`doc_id`, `source`, `text`) by source weight, excluding sources with weight 0."""
    spark = docs.sparkSession
    range_bits = max((docs.count() // _DOCUMENTS_PER_RANGE).bit_length(), 8)
    docs_with_sizes = docs.select(
        "doc_id",
        "source",
        "text",
        F.size(tokenize_words("text")).cast("long").alias("size"),
        F.xxhash64(F.lit(recipe.seed), "doc_id", "text").alias("turn"),
    ).withColumn("stretch", F.shiftright("turn", 64 - range_bits))
    range_sizes = checkpoint_dataframe(
        docs_with_sizes.groupBy("source", "stretch").agg(F.sum("size").alias("size"))
    )

    sources = range_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = (
        sources.orderBy(F.asc_nulls_last("source")).limit(MAX_SOURCES + 1).toArrow()
    )
    if len(sources) > MAX_SOURCES:
        raise ValueError(f"a mix can have at most {MAX_SOURCES} sources")
    sizes = sources["source_size"].to_numpy()
    targets = compute_capped_targets(
        sizes, np.array(weight_fn(sources["source"].to_pylist()), float), recipe
    )
    plan = spark.createDataFrame(
        sources.rename_columns({"source": "name"})
        .append_column("source_no", pa.array(np.arange(len(sizes))))
        .append_column("target", pa.array(targets, pa.float64()))
    )

    def join_plan(df: DataFrame) -> DataFrame:
        return df.join(F.broadcast(plan), F.expr("source <=> name"))

    docs_with_offsets = running(
        join_plan(docs_with_sizes),
        {"end": total("size")},
        keys=["source_no"],
        order=["turn", "doc_id"],
        block=F.col("stretch"),
        summarised_from=join_plan(range_sizes),
    ).withColumn("offset", F.col("end") - F.col("size"))

    slots = _build_slots(spark, sizes, targets, recipe).hint("shuffle_hash")
    truncated_span = (
        "struct(s.at, s.doc_id, s.start, least(s.length, n_tokens - s.at) AS length)"
    )
    blocks = (
        _pack_blocks(docs_with_offsets, recipe.block_tokens)
        .join(slots, ["source_no", "block"])
        .selectExpr(
            *("shard", "slot", "source", "epoch", "block", "n_tokens"),
            f"transform(filter(spans, s -> s.at < n_tokens), s -> {truncated_span}) AS spans",
            "substring_index(text, ' ', int(n_tokens)) AS text",
        )
    )
    return MixResult(
        docs_with_offsets.select(
            "doc_id", "source", "size", "offset", "source_size", "target"
        ),
        blocks,
    )


def count_sampled_tokens(mix: MixResult, recipe: MixConfig = MixConfig()) -> DataFrame:
    """Return `mix.documents` with `taken`, each one's sampled token count including repeats."""
    offset = F.col("block") * recipe.block_tokens + F.col("at") - F.col("start")
    sampled_counts = (
        mix.blocks.select("source", "block", F.inline("spans"))
        .groupBy(F.col("source").alias("taken_source"), offset.alias("taken_offset"))
        .agg(F.sum("length").alias("taken"))
    )
    offset_key = F.when(F.col("size") > 0, F.col("offset"))
    join_condition = F.expr("source <=> taken_source") & (
        offset_key == F.col("taken_offset")
    )
    joined = mix.documents.join(
        sampled_counts.hint("shuffle_hash"), join_condition, "left"
    )
    return joined.select(*mix.documents.columns, F.zeroifnull("taken").alias("taken"))


def alternating_weights(sources: Sequence[str | None]) -> list[float]:
    """Return one weight per source, cycling through 3, 1, 2."""
    return list(islice(cycle((3, 1, 2)), len(sources)))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens sampled from each document in a mix 1.5 times the size of the corpus."""
    sampled_counts = count_sampled_tokens(
        mix_sources(read_corpus(spark, data_dir), alternating_weights)
    )
    return sampled_counts.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )
