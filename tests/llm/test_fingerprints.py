import pytest
from pyspark.sql import functions as F

from meterwell.llm.fingerprints import (
    aggregate_fingerprints,
    fingerprint,
    estimate_similarity,
    update_fingerprint,
)
from tests.comparing import get_physical_plan
from tests.rows import values

EMPTY_FINGERPRINT = "0" * 512


def _make_lines(start: int, stop: int) -> str:
    return "\n".join(f"paragraph {n}" for n in range(start, stop))


def test_fingerprints_match_iff_paragraph_multisets_match(documents):
    text_groups = [
        [None, "", "\n\n"],
        ["a\nb é", "b é\n\na\n"],
        ["a\na\nb é"],
        ["a b é"],
        ["a\nb É"],
    ]
    text_groups += [
        [_make_lines(0, 20_000)],
        [_make_lines(0, 20_000) + "."],
        ["a\n" * 2**16],
    ]
    docs_df = documents(
        (group, text) for group, texts in enumerate(text_groups) for text in texts
    )
    fingerprints = set(values(docs_df.select("doc_id", fingerprint("text"))))
    assert (
        len(fingerprints)
        == len({digest for _, digest in fingerprints})
        == len(text_groups)
    )
    assert (0, EMPTY_FINGERPRINT) in fingerprints


def test_incremental_update_matches_full_recompute(spark):
    changes = [
        ("a\nb\nc", "b", "d\nd", "a\nd\nc\nd"),
        ("a", "a", None, ""),
        (None, None, "x", "x"),
        (
            _make_lines(0, 3000),
            _make_lines(0, 1000),
            _make_lines(3000, 3500),
            _make_lines(1000, 3500),
        ),
    ]
    changes_df = spark.createDataFrame(
        changes, "before string, gone string, new string, after string"
    )
    updated = update_fingerprint(fingerprint("before"), removed="gone", added="new")
    assert values(changes_df.select(updated == fingerprint("after"))) == [
        (True,)
    ] * len(changes)


@pytest.mark.parametrize(
    ("one", "other", "overlap", "error"),
    [
        (_make_lines(0, 50), _make_lines(0, 50), 1, 0),
        (None, "", 1, 0),
        ("a", None, 0, 0),
        (_make_lines(0, 100), _make_lines(5, 105), 95 / 105, 0.1),
        (_make_lines(0, 100), _make_lines(50, 150), 1 / 3, 0.2),
        (_make_lines(0, 100), _make_lines(100, 200), 0, 0.2),
    ],
    ids=["equal", "both empty", "one empty", "most", "half", "none"],
)
def test_similarity_approximates_paragraph_overlap(spark, one, other, overlap, error):
    fingerprints = (fingerprint(F.lit(text).cast("string")) for text in (one, other))
    assert spark.range(1).select(estimate_similarity(*fingerprints)).first()[
        0
    ] == pytest.approx(overlap, abs=error)


def test_corpus_fingerprint_is_independent_of_document_boundaries(documents):
    def compute_corpus_fingerprint(texts: list) -> list[tuple]:
        return values(
            aggregate_fingerprints(
                documents(texts).withColumn("fingerprint", fingerprint("text"))
            )
        )

    expected = values(
        documents([_make_lines(0, 9) + "\nx\nx"]).select(fingerprint("text"))
    )
    assert (
        compute_corpus_fingerprint(
            [_make_lines(4, 9), None, (None, "x"), (None, "x"), _make_lines(0, 4)]
        )
        == expected
    )
    assert compute_corpus_fingerprint([]) == [(EMPTY_FINGERPRINT,)]


def test_fingerprint_plan_has_no_python_udf_or_shuffle(spark):
    plan = get_physical_plan(
        spark.range(9).select(fingerprint(F.col("id").cast("string")))
    )
    assert "Python" not in plan and "Exchange" not in plan
