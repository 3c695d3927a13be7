"""Detect benchmark contamination with a prefix-filtered set similarity join, without Python UDFs.

Each benchmark item is split into sliding windows of `window_words` words; a shorter item is a
single window. A window is represented as the set of its shingles and their offsets. It matches a
document passage of the same length that contains enough of that set. If at most k shingles may be
missing, at least one of any k + 1 must be present, so only the k + 1 rarest in the corpus are
joined. Candidates that pass the length and position filters are verified word by word.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Null text
has no words. Duplicate documents get the same result, and duplicate items count once. An item with
a null ID still produces matches, but is omitted from `item_ids`. Texts are never truncated, other
columns are ignored, and there are no matches if either table is empty.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterwell.llm.corpus import (
    join_document_results,
    document_key,
    read_corpus,
    tokenize_words,
)
from meterwell.llm.scratch import ScratchDirectory, broadcast_if_small
from meterwell.operators.joins import skew_join

_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class OverlapConfig:
    """Criteria for matching a benchmark window.

    Attributes:
        containment: Minimum fraction of a window's shingles that must match at their offsets. A
            value of 1 requires an exact match; lower values allow word substitutions.
    """

    window_words: int = 10
    shingle_words: int = 5
    containment: float = 1.0


def _normalize_and_tokenize(text_col: str) -> Column:
    return tokenize_words(
        F.translate(text_col, string.ascii_uppercase, string.ascii_lowercase),
        _SEPARATOR_PATTERN,
    )


def _hash_ngram(start: Column, size: Column, config: OverlapConfig) -> Column:
    """Hash `size` consecutive elements of the `words` column, starting at index `start`."""
    offsets = range(config.shingle_words)
    return F.xxhash64(
        *(F.when(size > offset, F.get("words", start + offset)) for offset in offsets)
    )


def _build_item_windows(benchmark: DataFrame, config: OverlapConfig) -> DataFrame:
    length = F.least(F.size("words"), F.lit(config.window_words))
    return (
        benchmark.select(
            F.col("item_id").cast("string"),
            _normalize_and_tokenize("text").alias("words"),
        )
        .filter(F.size("words") > 0)
        .withColumn(
            "start", F.explode(F.sequence(F.lit(1), F.size("words") - length + 1))
        )
        .select("item_id", F.slice("words", "start", length).alias("words"))
        .withColumn("window", F.md5(F.array_join("words", " ")))
        .distinct()
    )


def _get_distinct_windows(item_windows: DataFrame, config: OverlapConfig) -> DataFrame:
    """Deduplicate windows and add each one's shingle count and match threshold (`needed`)."""
    return (
        item_windows.select("window", "words", F.size("words").alias("length"))
        .distinct()
        .withColumn("size", F.least("length", F.lit(config.shingle_words)))
        .withColumn("n_shingles", F.col("length") - F.col("size") + 1)
        .withColumn(
            "needed", F.ceil(F.col("n_shingles") * Decimal(str(config.containment)))
        )
    )


def _find_shingle_matches(
    docs: DataFrame, shingles: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Find every position in the corpus that matches a benchmark shingle."""
    sizes = shingles.agg(F.collect_set("size")).first()[0] or [config.shingle_words]
    vocabulary = broadcast_if_small(shingles.select("token").distinct(), row_bytes=16)
    return (
        docs.select(document_key(), _normalize_and_tokenize("text").alias("words"))
        .withColumn("size", F.explode(F.lit(sizes)))
        .select("*", F.posexplode_outer("words").alias("position", "word"))
        .filter(F.col("position") + F.col("size") <= F.size("words"))
        .select(
            "document",
            F.size("words").alias("n_words"),
            "position",
            _hash_ngram(F.col("position"), F.col("size"), config).alias("token"),
        )
        .join(vocabulary, "token", "left_semi")
    )


def _select_prefix_shingles(
    shingles: DataFrame, shingle_matches: DataFrame
) -> DataFrame:
    """Select just enough of each window's rarest shingles that any match must contain one."""
    by_frequency = Window.partitionBy("window").orderBy(
        F.asc_nulls_first("count"), "offset"
    )
    return (
        skew_join(
            shingles, shingle_matches.groupBy("token").count().hint("merge"), ["token"]
        )
        .withColumn("rank", F.row_number().over(by_frequency))
        .filter("rank <= n_shingles - needed + 1 AND count > 0")
        .select("token", "window", "offset", "length")
    )


def _generate_candidates(shingle_matches: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Generate candidate start positions at which the window fits within the document."""
    return (
        shingle_matches.join(broadcast_if_small(prefixes, row_bytes=80), "token")
        .withColumn("start", F.col("position") - F.col("offset"))
        .filter("length <= n_words AND start BETWEEN 0 AND n_words - length")
        .select("document", "start", "window")
    )


def _verify_candidates(
    docs: DataFrame, candidates: DataFrame, windows: DataFrame, config: OverlapConfig
) -> DataFrame:
    starts = candidates.groupBy("document").agg(F.collect_set("start").alias("starts"))
    passages = (
        join_document_results(docs, starts, "inner")
        .select(
            "document", "starts", _normalize_and_tokenize("row.text").alias("words")
        )
        .select("document", "words", F.explode("starts").alias("start"))
        .withColumn(
            "stretch", F.slice("words", F.col("start") + 1, config.window_words)
        )
        .select("document", "start", "stretch")
        .distinct()
    )
    match_predicate = "at -> slice(stretch, at, size) = slice(words, at, size)"
    candidate_passages = skew_join(
        candidates, passages.hint("merge"), ["document", "start"], "inner"
    )
    return (
        skew_join(candidate_passages, windows, ["window"], "inner")
        .filter(f"size(filter(sequence(1, n_shingles), {match_predicate})) >= needed")
        .selectExpr("document", "window", "start", "start + length AS end")
    )


def _merge_spans(window_matches: DataFrame) -> DataFrame:
    by_start = Window.partitionBy("document").orderBy("start")
    prev_max_end = F.max("end").over(
        by_start.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        window_matches.groupBy("document", "start")
        .agg(F.max("end").alias("end"))
        .withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("span_no", F.count_if("after_gap").over(by_start))
        .groupBy("document", "span_no")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy("document")
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )


def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Return `spans` and `item_ids` for each `document` that matches a benchmark window."""
    with ScratchDirectory(docs.sparkSession) as scratch:
        item_windows = scratch.table(_build_item_windows(benchmark, config))
        windows = scratch.table(_get_distinct_windows(item_windows, config))
        shingles = windows.withColumn(
            "offset", F.explode(F.sequence(F.lit(0), F.col("n_shingles") - 1))
        ).withColumn("token", _hash_ngram(F.col("offset"), F.col("size"), config))

        shingle_matches = scratch.table(_find_shingle_matches(docs, shingles, config))
        prefixes = scratch.table(_select_prefix_shingles(shingles, shingle_matches))
        candidates = scratch.table(_generate_candidates(shingle_matches, prefixes))
        window_matches = scratch.table(
            _verify_candidates(docs, candidates, windows, config)
        )

        matched_items = (
            window_matches.select("document", "window")
            .distinct()
            .join(item_windows, "window")
            .groupBy("document")
            .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
        )
        return scratch.result(
            _merge_spans(window_matches).join(matched_items, "document")
        )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return `doc_id`, `n_words`, `spans` and `item_ids` for every row of `docs`.

    Each span is a maximal run of matched words, with the index range `[start, end)`. `item_ids`
    lists the benchmark items with a matching window, sorted as strings.
    """
    word_counts = docs.select(
        document_key(),
        F.size(tokenize_words("text", _SEPARATOR_PATTERN)).alias("n_words"),
    )
    matches = _find_benchmark_matches(docs, benchmark, config).hint("shuffle_hash")
    return skew_join(word_counts, matches, ["document"]).selectExpr(
        "document.doc_id",
        "bigint(n_words) AS n_words",
        "nvl(spans, array()) AS spans",
        "nvl(item_ids, array()) AS item_ids",
    )


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return the rows of `docs` that do not match any benchmark window."""
    return join_document_results(
        docs, _find_benchmark_matches(docs, benchmark, config), "left_anti"
    ).select("row.*")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the contaminated words and matching benchmark items for each document."""
    docs, benchmark = (
        read_corpus(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "aggregate(spans, 0L, (words, span) -> words + span.end - span.start) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "size(spans) > 0 AS contaminated",
    )
