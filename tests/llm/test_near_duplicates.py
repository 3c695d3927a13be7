import random

import numpy as np
import pyarrow as pa
import pytest

from meterwell.llm.corpus import read_corpus
from meterwell.llm.near_duplicates import (
    SimilarityConfig,
    near_duplicate_documents,
    find_near_duplicate_groups,
    remove_near_duplicates,
    passes_pruning,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    random_text,
    cluster_by_similarity,
)
from tests.rows import values


def _expected_duplicate_groups(
    texts: dict[int, str | None], shingle_size: int, threshold: float
) -> list[tuple]:
    shingle_sets = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
        shingle_sets[doc_id] = {
            b" ".join(words[start : start + shingle_size]) for start in starts
        }
    root_by_doc = cluster_by_similarity(shingle_sets, threshold)
    return [
        (n, len(shingle_sets[n]), root_by_doc[n], root_by_doc[n] == n)
        for n in sorted(texts)
    ]


@pytest.mark.parametrize(("size", "threshold"), [(3, 0.85), (5, 0.8)])
def test_groups_match_brute_force(documents, size, threshold):
    rng = random.Random(size)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "ONE",
        "one two",
        "two one",
        "été",
        "ÉTÉ",
        "a " * 9,
        "a\n" * 30,
    ]
    for original in (random_text(rng, 150) for _ in range(3)):
        texts += [
            apply_random_edits(rng, original, rng.randrange(6)) for _ in range(40)
        ]
    unique_words = [f"w{n}" for n in range(19 + size)]
    texts += [
        " ".join(unique_words),
        " ".join(unique_words[: round(20 * threshold) + size - 1]),
    ]
    texts += [
        long_text := random_text(rng, 100_000),
        apply_random_edits(rng, long_text, 100),
    ]
    rng.shuffle(texts)
    groups_df = find_near_duplicate_groups(
        documents(texts), SimilarityConfig(size, threshold)
    )
    assert values(groups_df) == _expected_duplicate_groups(
        dict(enumerate(texts)), size, threshold
    )


def test_sample_corpus_groups_match_brute_force(spark, sample_dir):
    texts = dict(values(read_corpus(spark, sample_dir), "doc_id", "text"))
    assert values(
        near_duplicate_documents(spark, sample_dir)
    ) == _expected_duplicate_groups(texts, 3, 0.85)


def test_pruning_respects_miss_probability_and_drops_dissimilar_pairs():
    config = SimilarityConfig(miss_probability=0.02)

    def estimate_pass_rate(match_probability: float) -> float:
        mismatches = (
            np.random.default_rng(0).random((20_000, config.n_hashes))
            > match_probability
        )
        signatures = (
            pa.array([row.tobytes() for row in side])
            for side in (mismatches, mismatches & False)
        )
        return np.mean(passes_pruning(*signatures, config.least_matches()).to_pylist())

    assert estimate_pass_rate(0.8) >= 0.99 and estimate_pass_rate(0.5) < 0.01


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(documents):
    expected_rows = [
        (1, "a b"),
        (2, "c d"),
        (2, "e f"),
        (None, "g h"),
        (5, None),
        (6, None),
        (7, ""),
    ]
    docs_df = documents([*expected_rows, (1, "a b"), (None, "A  b"), (3, "c d")])
    deduplicated_df = remove_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes and values(
        deduplicated_df
    ) == values(documents(expected_rows))


def test_empty_corpus_has_no_groups(documents):
    assert values(find_near_duplicate_groups(documents([]))) == []
