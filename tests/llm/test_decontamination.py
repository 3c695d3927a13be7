import math
import random
import re

import pytest

from meterwell import expected_sql
from meterwell.llm import scratch
from meterwell.llm.decontamination import (
    OverlapConfig,
    benchmark_contamination,
    find_contamination,
    remove_contaminated,
)
from tests.comparing import assert_matches_sql
from tests.llm.texts import EDGE_CASE_TEXTS, random_text
from tests.rows import values


@pytest.fixture
def benchmark(spark, cluttered):
    return lambda items: cluttered(
        spark.createDataFrame(items, "item_id long, text string")
    )


def _tokenize(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def _brute_force_overlap(
    text: str | None, items: list[tuple], overlap: OverlapConfig
) -> tuple:
    """Compute the expected overlap by comparing every benchmark window at every text position."""
    words = _tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, _tokenize(item_text))
        for item_id, item_text in items
        if _tokenize(item_text)
    ):
        window_size = min(len(item_words), overlap.window_words)
        shingle_size = min(window_size, overlap.shingle_words)
        for item_start in range(len(item_words) - window_size + 1):
            for doc_start in range(len(words) - window_size + 1):
                shingle_matches = [
                    item_words[item_start + n : item_start + n + shingle_size]
                    == words[doc_start + n : doc_start + n + shingle_size]
                    for n in range(window_size - shingle_size + 1)
                ]
                if sum(shingle_matches) >= math.ceil(
                    overlap.containment * len(shingle_matches)
                ):
                    matched_positions.update(range(doc_start, doc_start + window_size))
                    matched_ids.add(item_id)
    return len(words), sorted(matched_positions), sorted(map(str, matched_ids - {None}))


@pytest.mark.parametrize(
    ("overlap", "broadcast_bytes"),
    [
        (OverlapConfig(), 2**20),
        (OverlapConfig(), 0),
        (OverlapConfig(9, 2, 0.75), 2**20),
    ],
)
def test_contamination_matches_brute_force_sliding_window(
    documents, benchmark, monkeypatch, overlap, broadcast_bytes
):
    monkeypatch.setattr(scratch, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(1)

    def make_text(n_words: int) -> str:
        words = rng.choices(["a", "A", "é", "É"], [4, 4, 8, 1], k=n_words)
        return "".join(word + rng.choice([" ", "_", ",\n"]) for word in words)

    items = [
        (n, make_text(n_words))
        for n, n_words in enumerate([30, 30, 12, 10, 9, 7], start=7)
    ]
    items += [
        items[0],
        (1, None),
        (2, "..."),
        (3, "É É"),
        (4, "One"),
        (None, "É a É"),
        (5, "one"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(make_text(n_words) for n_words in range(0, 120, 3)),
        items[3][1],
    ]
    positions_expr = (
        "flatten(transform(spans, span -> sequence(span.start, span.end - 1)))"
    )
    actual = find_contamination(documents(texts), benchmark(items), overlap)
    expected = [
        (n, *_brute_force_overlap(text, items, overlap)) for n, text in enumerate(texts)
    ]
    assert values(actual, "doc_id", "n_words", positions_expr, "item_ids") == expected


def test_sample_corpus_contamination_matches_reference_sql(spark, sample_dir):
    statement = expected_sql.statement("benchmark_contamination")
    assert_matches_sql(
        benchmark_contamination(spark, sample_dir), sample_dir, statement
    )


def test_preserves_clean_rows_and_all_columns(documents, benchmark):
    rng = random.Random(2)
    item = random_text(rng, 10)
    clean = [(1, "fine"), (1, "fine"), (None, None), (2, item.rsplit(" ", 1)[0])]
    long_text = f"{random_text(rng, 100_000)} {item}"
    docs = documents([*clean, (1, item), (None, item), (3, long_text), (3, long_text)])
    assert values(remove_contaminated(docs, benchmark([(1, item)]))) == values(
        documents(clean)
    )


def test_empty_inputs_report_no_contamination(documents, benchmark):
    assert values(find_contamination(documents([]), benchmark([(1, "a")]))) == []
    assert values(find_contamination(documents(["a"]), benchmark([]))) == [
        (0, 1, [], [])
    ]
