"""Remove exact and near-duplicate lines across the corpus.

Texts are split on line feeds, and lines are trimmed before comparison. Two lines match if their
character shingle sets meet the similarity threshold. MinHash LSH generates candidate pairs, which
are verified on the full sets. Only the first line of each connected component is retained, ordered
by `doc_id` and then position. No Python UDFs run unless a `NumpyLineSimilarity` is passed.

Blank lines are always retained and are not counted. Null texts stay null, and null ids sort first.
Rows with the same id and text are treated as one document and get the same result. Lines and texts
are never truncated, other columns are passed through, and an empty corpus returns no rows.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwell.llm.corpus import join_document_results, document_key, read_corpus
from meterwell.llm.line_similarity import LineSimilarity
from meterwell.llm.linking import (
    NodeComparator,
    prefilter_pair_nodes,
    get_bucket_members,
    find_duplicate_nodes,
    with_both,
)
from meterwell.llm.scratch import ScratchDirectory
from meterwell.operators.joins import sieved

_WHITESPACE_CHARS = " \t\r"


def _is_blank(line: Column) -> Column:
    return F.ltrim(line, F.lit(_WHITESPACE_CHARS)) == ""


def _trim_line(line: Column) -> Column:
    """Trim whitespace. Right-trimming scans the whole string in Spark, so skip it when possible."""
    has_trailing_space = reduce(or_, map(line.endswith, _WHITESPACE_CHARS))
    whitespace = F.lit(_WHITESPACE_CHARS)
    return F.when(has_trailing_space, F.btrim(line, whitespace)).otherwise(
        F.ltrim(line, whitespace)
    )


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per trimmed, non-blank `line`, with its document key and line number."""
    return (
        docs.select(document_key(), F.split("text", "\n").alias("lines"))
        .select("document.*", F.posexplode_outer("lines").alias("line_no", "line"))
        .filter(~_is_blank(F.col("line")))
        .withColumn("line", _trim_line(F.col("line")))
    )


def _place() -> Column:
    return F.struct(F.struct("doc_id", "text_hash").alias("document"), "line_no")


def _get_distinct_lines(docs: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return one `node` per distinct line, with its `first` occurrence and its LSH `buckets`."""
    digests = {
        "digest_high": F.xxhash64("line"),
        "digest_low": F.xxhash64(F.lit(1), "line"),
    }
    lines = _explode_lines(docs).withColumns(digests)
    first_position = F.min(F.struct("doc_id", "text_hash", "line_no"))
    distinct_lines = lines.groupBy(*digests).agg(
        first_position.alias("at"), F.any_value("line").alias("line")
    )
    # Keep the digests as grouping keys so that computing signatures needs no extra shuffle.
    return similarity.banded(distinct_lines.select(*digests, "at.*", "line")).select(
        F.monotonically_increasing_id().alias("node"),
        _place().alias("first"),
        "buckets",
    )


def _with_line_text(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Look up each `line` at its first occurrence, without shuffling whole documents."""
    keyed_docs = docs.select("doc_id", "text", document_key())
    exploded = _explode_lines(
        sieved(keyed_docs, lines.select("first.document"), "document")
    )
    prefiltered = sieved(
        exploded.select(_place().alias("first"), "line"), lines, "first"
    )
    return prefiltered.join(lines.hint("shuffle_hash"), "first")


def _build_comparator(
    lines: DataFrame, similarity: LineSimilarity, scratch: ScratchDirectory
) -> NodeComparator:
    sketches = scratch.table(similarity.sketched(lines.select("node", "line")))

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        pairs = scratch.table(pairs)
        sketch_pairs = with_both(pairs, prefilter_pair_nodes(sketches, pairs), "sketch")
        candidates = scratch.table(
            similarity.possible_pairs(sketch_pairs).select(*pairs.columns)
        )
        return similarity.similar_pairs(
            with_both(candidates, prefilter_pair_nodes(lines, candidates), "line")
        )

    return NodeComparator(
        verify_pairs, similarity.shingles("line"), similarity.threshold
    )


def _get_retained_lines(docs: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return the line numbers to retain per `document`: those that are first in their component."""
    with ScratchDirectory(docs.sparkSession, dictionaries=False) as scratch:
        lines = scratch.table(_get_distinct_lines(docs, similarity))
        members = get_bucket_members(lines, scratch)
        prefiltered = sieved(lines.select("node", "first"), members, "node")
        candidate_nodes = scratch.table(
            prefiltered.join(members.hint("shuffle_hash"), "node", "left_semi")
        )
        candidate_lines = scratch.table(_with_line_text(docs, candidate_nodes))
        comparator = _build_comparator(candidate_lines, similarity, scratch)
        duplicates = find_duplicate_nodes(members, candidate_lines, comparator, scratch)
        return scratch.result(
            lines.selectExpr(
                "first.document.*", "first.line_no AS new", "NULL AS similar"
            )
            .union(duplicates.selectExpr("first.document.*", "NULL", "first.line_no"))
            .repartition("doc_id", "text_hash")
            .groupBy("doc_id", "text_hash")
            .agg(
                F.array_except(F.collect_list("new"), F.collect_list("similar")).alias(
                    "kept"
                )
            )
            .select(F.struct("doc_id", "text_hash").alias("document"), "kept")
        )


def _deduplicate_lines(docs: DataFrame, similarity: LineSimilarity) -> DataFrame:
    blank_indices = F.transform("lines", lambda line, i: F.when(_is_blank(line), i))
    retained_lines = F.transform(
        F.sort_array(F.concat("kept", "blank")), lambda i: F.col("lines")[i]
    )
    n_lines = F.zeroifnull(F.array_size("lines") - F.array_size("blank")).cast("long")
    return (
        join_document_results(docs, _get_retained_lines(docs, similarity))
        .withColumns(
            {"lines": F.split("row.text", "\n"), "kept": F.coalesce("kept", F.array())}
        )
        .withColumn("blank", F.array_compact(blank_indices))
        .select(
            "row",
            F.array_join(retained_lines, "\n").alias("text"),
            n_lines.alias("n_lines"),
            (n_lines - F.size("kept")).alias("n_removed"),
        )
    )


def remove_duplicate_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Remove duplicate lines from `docs`, dropping documents that had lines and lost them all.

    `n_chars` is recomputed if present. All other columns are unchanged.
    """
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    deduplicated = _deduplicate_lines(docs, similarity).filter(
        "n_lines = 0 OR n_removed < n_lines"
    )
    return deduplicated.select(row.alias("row")).select("row.*")


def summarize_line_removals(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Return each row's `doc_id`, deduplicated `text`, original `n_lines` and `n_removed`."""
    return _deduplicate_lines(docs, similarity).select(
        "row.doc_id", "text", "n_lines", "n_removed"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus and return each document's text with duplicates of earlier lines removed."""
    return summarize_line_removals(read_corpus(spark, data_dir))
