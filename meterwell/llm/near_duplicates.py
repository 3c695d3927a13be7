"""Group near-duplicate documents using MinHash LSH with sequential Bayesian verification.

Each document is represented by its set of word shingles, with ASCII letters lower-cased; a text
shorter than the shingle size forms a single shingle. Identical sets are processed once. LSH banding
generates candidate pairs, whose signatures are then compared in batches. A pair is pruned as soon
as its posterior probability of reaching the threshold is negligible (BayesLSH-Lite, Satuluri and
Parthasarathy, 2012). The remaining pairs are verified by exact Jaccard similarity, so there are no
false positives.

A null or blank text has an empty set and matches nothing. Null ids are skipped when choosing a
group's id. Duplicate rows get the same result, and rows that only share an id are different
documents. Texts are never truncated, other columns are ignored, and an empty corpus produces no
rows.
"""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterwell.llm.corpus import join_document_results, document_key, read_corpus
from meterwell.llm.linking import (
    NodeComparator,
    get_bucket_members,
    find_duplicate_nodes,
    with_both,
)
from meterwell.llm.scratch import ScratchDirectory
from meterwell.llm.words import (
    distinct,
    iter_chunks,
    compute_minhashes,
    splitmix64,
    split_words,
)
from meterwell.operators.joins import skew_join

_SKETCH_SCHEMA = "n_shingles long, digest binary, signature binary, buckets array<long>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Parameters for near-duplicate matching.

    Attributes:
        threshold: Minimum Jaccard similarity between the shingle sets of matching documents.
        miss_probability: False negative probability for a pair exactly at the threshold, split
            evenly between banding and pruning.
        band_rows: MinHash values per band. Higher values produce fewer unrelated candidate pairs.
        batch: Number of signature values compared between posterior checks.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_probability: float = 1e-6
    band_rows: int = 7
    batch: int = 32

    @property
    def bands(self) -> int:
        error_budget = self.miss_probability / 2
        return math.ceil(
            math.log(
                error_budget, max(1 - self.threshold**self.band_rows, error_budget)
            )
        )

    @property
    def n_hashes(self) -> int:
        return self.bands * self.band_rows

    def least_matches(self) -> dict[int, int]:
        """Return the minimum match counts, keyed by the number of signature values compared.

        Under a uniform prior, m matches out of n give the posterior Beta(m + 1, n - m + 1). Its
        mass above the threshold t equals P(Binomial(n + 1, t) <= m). That is at least 1 - t times
        the probability that a pair at the threshold has at most m matches.
        """
        sample_sizes = range(self.batch, min(self.n_hashes, 512) + 1, self.batch)
        t = self.threshold

        def compute_min_matches(n: int) -> int:
            error_budget = self.miss_probability / 2 / len(sample_sizes) * (1 - t)
            pmf = (
                math.comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m) for m in range(n)
            )
            return sum(mass <= error_budget for mass in accumulate(pmf))

        return {n: compute_min_matches(n) for n in sample_sizes}


def _hash_shingles(texts: pa.Array, size: int) -> list[np.ndarray]:
    words = split_words(pc.ascii_lower(texts))
    hashes, counts = words.hashes(), words.counts()
    _, ngrams = words.grams(hashes, tuple(range(size)))
    shingle_sets = np.split(ngrams, np.cumsum(np.maximum(counts - size + 1, 0))[:-1])
    ends = np.cumsum(counts)
    for short_idx in np.flatnonzero((counts > 0) & (counts < size)):
        word_hashes = hashes[ends[short_idx] - counts[short_idx] : ends[short_idx]]
        shingle_sets[short_idx] = splitmix64(
            word_hashes + np.arange(len(word_hashes), dtype=np.uint64)
        ).sum(keepdims=True)
    return [distinct(shingles) for shingles in shingle_sets]


def _sketch_chunk(texts: pa.Array, config: SimilarityConfig) -> pa.Array:
    shingle_sets = _hash_shingles(texts, config.shingle_words)
    counts = np.array([len(shingles) for shingles in shingle_sets])
    minhashes = compute_minhashes(np.concatenate(shingle_sets), counts, config.n_hashes)
    buckets = (
        minhashes.reshape(len(shingle_sets), config.bands, -1)
        .sum(axis=2)
        .view(np.int64)
    )
    fields = {
        "n_shingles": counts,
        "digest": [
            hashlib.blake2b(shingles, digest_size=16).digest()
            for shingles in shingle_sets
        ],
        # One byte per value is enough: collisions can only prevent a pair from being pruned.
        "signature": [row.tobytes() for row in minhashes.astype(np.uint8)],
        "buckets": list(buckets),
    }
    return pa.record_batch(fields).to_struct_array()


def _compute_sketches(texts: pa.Array, config: SimilarityConfig) -> pa.Array:
    return pa.concat_arrays(
        [_sketch_chunk(chunk, config) for chunk in iter_chunks(texts)]
    )


def passes_pruning(
    left_signatures: pa.Array, right_signatures: pa.Array, min_matches: dict[int, int]
) -> pa.Array:
    """Return whether each signature pair has enough matching values at every pruning step."""
    left, right = (
        np.frombuffer(b"".join(side.to_pylist()), np.uint8).reshape(len(side), -1)
        for side in (left_signatures, right_signatures)
    )
    active = np.ones(len(left), bool)
    matches = np.zeros(len(left), int)
    start = 0
    for end, required in min_matches.items():
        matches[active] += (left[active, start:end] == right[active, start:end]).sum(
            axis=1
        )
        active &= matches >= required
        start = end
    return pa.array(active)


def _are_similar(
    left_texts: pa.Array, right_texts: pa.Array, config: SimilarityConfig
) -> pa.Array:
    @lru_cache(maxsize=4)
    def get_shingles(text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        size = min(config.shingle_words, len(words))
        return set(zip(*(words[start:] for start in range(size))))

    def jaccard(left: pa.Scalar, right: pa.Scalar) -> float:
        left_set, right_set = (
            get_shingles(text.as_buffer().to_pybytes()) for text in (left, right)
        )
        n_shared = len(left_set & right_set)
        return n_shared / (len(left_set) + len(right_set) - n_shared)

    return pa.array(
        [jaccard(*pair) >= config.threshold for pair in zip(left_texts, right_texts)],
        "bool",
    )


def _build_comparator(
    candidates: DataFrame, config: SimilarityConfig
) -> NodeComparator:
    min_matches = config.least_matches()
    pruning_udf = F.arrow_udf(
        lambda left, right: passes_pruning(left, right, min_matches), "boolean"
    )
    is_similar_udf = F.arrow_udf(
        lambda left, right: _are_similar(left, right, config), "boolean"
    )

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        with_signatures = with_both(pairs, candidates, "signature")
        remaining_pairs = with_signatures.filter(
            pruning_udf("one_signature", "other_signature")
        )
        return with_both(remaining_pairs, candidates, "text").filter(
            is_similar_udf("one_text", "other_text")
        )

    @F.arrow_udf("array<long>")
    def shingles_udf(texts: pa.Array) -> pa.Array:
        chunks = (
            _hash_shingles(chunk, config.shingle_words) for chunk in iter_chunks(texts)
        )
        return pa.array(
            [
                hashes.view(np.int64)
                for shingle_sets in chunks
                for hashes in shingle_sets
            ]
        )

    return NodeComparator(verify_pairs, shingles_udf("text"), config.threshold)


def _assign_duplicate_groups(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's `document`, `n_shingles` and `keeper` (its group's first document)."""
    sketch_udf = F.arrow_udf(
        lambda texts: _compute_sketches(texts, config), _SKETCH_SCHEMA
    )
    null_ids_last = F.struct(F.isnull("document.doc_id").alias("unnamed"), "document")
    with ScratchDirectory(docs.sparkSession) as scratch:
        sketches = scratch.table(
            docs.select(document_key(), sketch_udf("text").alias("it")).select(
                "document", "it.*"
            )
        )
        distinct_sets = scratch.table(
            sketches.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(
                F.min(null_ids_last).alias("first"),
                *(F.any_value(name).alias(name) for name in ("signature", "buckets")),
            )
            .withColumn("node", F.monotonically_increasing_id())
        )
        bucket_members = get_bucket_members(distinct_sets, scratch)
        candidate_sets = distinct_sets.join(
            bucket_members.hint("shuffle_hash"), "node", "left_semi"
        )
        candidates = scratch.table(
            join_document_results(
                docs,
                candidate_sets.withColumn("document", F.col("first.document")),
                "inner",
            )
            .select("node", "first", "signature", "row.text")
            .dropDuplicates(["node"])
        )
        duplicates = find_duplicate_nodes(
            bucket_members, candidates, _build_comparator(candidates, config), scratch
        )
        representatives = skew_join(
            distinct_sets, duplicates.drop("first"), ["node"]
        ).selectExpr(
            "hex(digest) AS set_name", "nvl(first_of_group, first).document AS keeper"
        )
        return scratch.result(
            skew_join(
                sketches.withColumn("set_name", F.hex("digest")),
                representatives,
                ["set_name"],
            ).selectExpr("document", "n_shingles", "nvl(keeper, document) AS keeper")
        )


def find_near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for every row.

    `component_id` is the smallest id in the row's connected component, and `kept` is true when it
    equals the row's `doc_id`.
    """
    return _assign_duplicate_groups(docs, config).selectExpr(
        "document.doc_id",
        "n_shingles",
        "keeper.doc_id AS component_id",
        "document.doc_id <=> keeper.doc_id AS kept",
    )


def remove_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate `docs`, keeping a single copy of the row with the smallest id in each group."""
    representatives = (
        _assign_duplicate_groups(docs, config)
        .filter("document = keeper")
        .groupBy("document")
        .count()
    )
    representative_rows = join_document_results(docs, representatives, "inner")
    if representatives.filter("count > 1").isEmpty():
        return representative_rows.select("row.*")
    row_number = F.row_number().over(
        Window.partitionBy("document").orderBy(F.hash(F.to_json("row")))
    )
    return (
        representative_rows.withColumn("copy_no", row_number)
        .filter("copy_no = 1")
        .select("row.*")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word shingles have a Jaccard similarity of at least 0.85."""
    config = SimilarityConfig(shingle_words=3, threshold=0.85)
    return find_near_duplicate_groups(read_corpus(spark, data_dir), config)
