import random

import pytest
from pyspark.sql import functions as F

from meterwell.llm import duplicate_lines, line_similarity
from meterwell.llm.duplicate_lines import (
    deduplicated_lines,
    summarize_line_removals,
    remove_duplicate_lines,
)
from meterwell.llm.line_similarity import LineSimilarity, NumpyLineSimilarity
from meterwell.llm.linking import with_both
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    random_text,
    cluster_by_similarity,
)
from tests.rows import values

parametrize_implementations = pytest.mark.parametrize(
    "similarity", [LineSimilarity(), NumpyLineSimilarity()]
)


def _shingles(line: str) -> set[str]:
    line = line.strip(" \t\r")
    return (
        {line[start : start + 8] for start in range(max(len(line) - 7, 1))}
        if line
        else set()
    )


@parametrize_implementations
def test_keeps_first_line_of_each_connected_component(documents, similarity):
    rng = random.Random(1)
    originals = [random_text(rng, n_words) for n_words in (1, 2, 5, 40, 60, 80, 120)]
    edit_chain = [random_text(rng, 80)]
    while len(edit_chain) < 30:
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 1))
    lines = [
        *originals * 3,
        *edit_chain,
        *["", "  "] * 4,
        *(f" {line}\r" for line in originals),
    ]
    lines += [
        apply_random_edits(rng, line, n_edits)
        for line in originals
        for n_edits in (1, 1, 30)
    ]
    rng.shuffle(lines)
    texts = [lines[start::12] for start in range(12)]

    shingle_sets = {
        (n, line_no): _shingles(line)
        for n, text in enumerate(texts)
        for line_no, line in enumerate(text)
    }
    representatives = cluster_by_similarity(shingle_sets, 0.8)
    expected = [
        (
            n,
            "\n".join(
                line
                for line_no, line in enumerate(text)
                if representatives[n, line_no] == (n, line_no)
            ),
        )
        for n, text in enumerate(texts)
    ]
    cleaned = summarize_line_removals(documents(map("\n".join, texts)), similarity)
    assert values(cleaned, "doc_id", "text") == expected


@parametrize_implementations
def test_near_threshold_pairs_meet_recall_without_false_positives(
    documents, similarity
):
    rng = random.Random(2)
    pairs = [
        (line, apply_random_edits(rng, line, 3))
        for line in (random_text(rng, 60) for _ in range(1500))
    ]
    cleaned = summarize_line_removals(documents(map("\n".join, pairs)), similarity)
    removed_counts = dict(values(cleaned, "doc_id", "n_removed"))
    outcomes = {True: [], False: []}
    for doc_id, pair in enumerate(pairs):
        left, right = map(_shingles, pair)
        outcomes[len(left & right) / len(left | right) >= 0.8].append(
            removed_counts[doc_id]
        )
    assert min(map(len, outcomes.values())) > 300 and not any(outcomes[False])
    assert sum(outcomes[True]) >= LineSimilarity.recall * len(outcomes[True])


def test_hashes_duplicates_once_and_skips_exact_comparison_of_dissimilar_lines(
    documents,
):
    hashed_counts, compared_counts = [], []

    class LineSimilaritySpy(LineSimilarity):
        def banded(self, lines):
            hashed_counts.append(lines.count())
            return super().banded(lines)

        def similar_pairs(self, pairs):
            compared_counts.append(pairs.count())
            return super().similar_pairs(pairs)

    rng = random.Random(5)
    lines = [random_text(rng, 40) for _ in range(50)]
    texts = [f"{line}\n{line} {random_text(rng, 30)}\n{line}" for line in lines]
    cleaned = summarize_line_removals(
        documents([*texts, f"{lines[0]}!"]), LineSimilaritySpy()
    )
    assert values(cleaned, "n_removed") == [(1,)] * 51
    assert (sum(hashed_counts), sum(compared_counts)) == (101, 1)


def test_shuffles_line_text_only_for_candidate_pairs(documents, monkeypatch):
    shuffled_counts = {"sketch": 0, "line": 0}

    def spy_with_both(pairs, nodes, column):
        shuffled_counts[column] += nodes.count()
        return with_both(pairs, nodes, column)

    monkeypatch.setattr(duplicate_lines, "with_both", spy_with_both)
    rng = random.Random(7)
    lines = [random_text(rng, 40) for _ in range(50)]
    texts = [f"{line}\n{line} {random_text(rng, 30)}" for line in lines]
    cleaned = summarize_line_removals(documents([*texts, f"{lines[0]}!"]))
    assert values(cleaned.filter("n_removed > 0"), "doc_id") == [(50,)]
    assert shuffled_counts["line"] == 2 < shuffled_counts["sketch"]


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_jaccard_similarity_uses_distinct_shingles_of_both_lines(spark, threshold):
    lines = ["a", "ab" * 5, "ab" * 90, "ab" * 90 + "c", "abcdefghijk", "abcdefghijk😀"]
    lines += ["abcdefghijk" * 2, "abcdefghijk" * 9 + "!"]
    pairs = [(left, right) for left in lines for right in lines]
    pairs_df = spark.createDataFrame(pairs, "one_line string, other_line string")
    shingle_sets = ((pair, *map(_shingles, pair)) for pair in pairs)
    expected = [
        pair for pair, a, b in shingle_sets if len(a & b) / len(a | b) >= threshold
    ]
    assert set(
        values(LineSimilarity(threshold=threshold).similar_pairs(pairs_df))
    ) == set(expected)


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_sketch_filter_has_no_false_negatives(spark, threshold):
    rng = random.Random(6)
    similarity = LineSimilarity(threshold=threshold)
    lines = [random_text(rng, n_words) for n_words in (1, 3, 20, 60, 2000) * 10]
    pairs = [
        (line, apply_random_edits(rng, line, n_edits))
        for line in lines
        for n_edits in (0, 1, 3, 20)
    ]
    pairs += [("abcdefghijk", "abcdefghijk😀"), ("ab" * 5, "ab" * 5000)]
    rows = [
        (n, side, line)
        for n, pair in enumerate(pairs)
        for side, line in enumerate(pair)
    ]
    sketches = similarity.sketched(
        spark.createDataFrame(rows, "n int, end int, line string")
    )
    sketch_pairs = sketches.groupBy("n").agg(
        F.min_by("sketch", "end").alias("one_sketch"),
        F.max_by("sketch", "end").alias("other_sketch"),
    )
    shingle_sets = enumerate(map(_shingles, pair) for pair in pairs)
    similar = {
        (n,) for n, (a, b) in shingle_sets if len(a & b) / len(a | b) >= threshold
    }
    candidates = set(values(similarity.possible_pairs(sketch_pairs), "n"))
    assert similar <= candidates and len(candidates) < len(pairs)


@pytest.mark.parametrize("threshold", [0.7, 0.8])
def test_packed_shingle_rows_yield_minimum_hash_per_bin(spark, monkeypatch, threshold):
    similarity = LineSimilarity(threshold=threshold)
    original_by_bin = line_similarity._by_bin
    captured = []
    n_bins = similarity.bands * similarity.band_rows

    def spy_by_bin(df, *args):
        captured.extend([df, original_by_bin(df, *args)])
        return captured[-1]

    monkeypatch.setattr(line_similarity, "_by_bin", spy_by_bin)
    rng = random.Random(8)
    lines = [f"é😀{random_text(rng, 200)}"[:length] for length in range(1, 200)]
    similarity.banded(spark.createDataFrame(enumerate(lines), "n int, line string"))
    packed_rows, min_hashes = captured

    shingles = [
        (n, line[start : start + 8])
        for n, line in enumerate(lines)
        for start in range(max(len(line) - 7, 1))
    ]
    hashed = spark.createDataFrame(shingles, "n int, shingle string")
    hashed = hashed.selectExpr("n", "xxhash64(encode(shingle, 'UTF-32')) AS hash")
    expected = [[None] * n_bins for _ in lines]
    hash_halves = hashed.selectExpr("hash << 32 AS low", "hash >>> 32 AS high", "n")
    for low, high, n in sorted(hash_halves.collect(), reverse=True):
        expected[n][high * n_bins >> 32] = low >> 32
    assert [bins for _, *bins in min_hashes.orderBy("n").collect()] == expected
    assert packed_rows.count() < len(shingles) / 3


def test_preserves_columns_for_edge_case_rows(documents):
    long_line = random_text(random.Random(3), 60_000)
    many_lines = "\n".join(f"{n:x}" for n in range(4096, 24_096))
    docs = documents(
        [
            *EDGE_CASE_TEXTS,
            (10, f"{long_line}\n{long_line}!"),
            (11, many_lines),
            (12, "one\n\none"),
        ]
        + [(13, "twice"), (13, "twice"), (13, "shared id\nno id"), (None, "no id")]
    ).withColumn("n_chars", F.lit(-1))
    cleaned = remove_duplicate_lines(docs)
    expected = [
        *EDGE_CASE_TEXTS,
        (10, long_line),
        (11, many_lines),
        (13, "twice"),
        (13, "twice"),
    ]
    expected = documents([*expected, (13, "shared id"), (None, "no id")])
    assert cleaned.dtypes == docs.dtypes
    assert values(cleaned) == values(expected.withColumn("n_chars", F.length("text")))


def test_deduplicates_corpus_without_python_workers(
    spark, documents, tmp_path, monkeypatch
):
    line = random_text(random.Random(4), 60)
    documents([line, f"{line}!\nown"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    monkeypatch.setattr(spark.sparkContext, "pythonExec", str(tmp_path / "no-python"))
    cleaned = deduplicated_lines(spark, str(tmp_path))
    assert values(cleaned, "doc_id", "text") == [(0, line), (1, "own")]


def test_empty_corpus_returns_no_rows(documents):
    assert values(summarize_line_removals(documents([]))) == []
