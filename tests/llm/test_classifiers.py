"""Tests for the text classifiers. Toxic and low-quality samples use made-up words."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from meterwell.llm.corpus import read_corpus
from meterwell.llm.quality import QualityModelConfig, fit_quality, quality_scores
from meterwell.llm.toxicity import (
    FtrlConfig,
    fit_toxicity,
    remove_toxic,
    toxicity_scores,
)
from meterwell.llm.training import (
    sample_labelled_examples,
    predict_labels,
    read_training_labels,
)
from tests.llm.texts import EDGE_CASE_TEXTS, random_text
from tests.rows import values


@pytest.fixture
def labels(spark, cluttered):
    return lambda rows: cluttered(
        spark.createDataFrame(list(rows), "doc_id long, label int")
    )


def _is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.mark.parametrize(
    ("scores", "column", "accuracy"),
    [(quality_scores, "quality", 0.98), (toxicity_scores, "toxic", 0.95)],
)
def test_holdout_accuracy_meets_threshold(spark, sample_dir, scores, column, accuracy):
    scored = scores(spark, sample_dir).collect()
    true_labels = dict(
        values(read_corpus(spark, sample_dir, "labels"), "doc_id", column)
    )
    training_labels = values(read_training_labels(spark, sample_dir, column))
    assert training_labels == [
        pair for pair in true_labels.items() if not _is_held_out(pair[0])
    ]
    assert all(
        0 <= row.score <= 1 and row.held_out == _is_held_out(row.doc_id)
        for row in scored
    )
    holdout_rows = [row for row in scored if row.held_out and row.doc_id in true_labels]
    assert (
        np.mean([row.predicted == true_labels[row.doc_id] for row in holdout_rows])
        >= accuracy
    )


def test_sampling_deduplicates_by_id_and_respects_limit(documents, labels):
    docs = documents([(1, "b"), (1, "a"), (2, None), (3, "c"), (None, "d"), (4, "e")])
    labels_df = labels([(1, 0), (1, 1), (2, 1), (3, None), (None, 1), (4, 0), (9, 1)])
    examples = sample_labelled_examples(docs, labels_df, 10)
    assert values(examples, "text", "label") == [(None, 1.0), ("a", 0.5), ("e", 0.0)]
    assert sample_labelled_examples(docs, labels_df, 2).count() == 2


def test_sharded_toxicity_model_learns_sparse_word_and_skip_gram_features(
    documents, labels
):
    rng = random.Random(1)

    def make_text(is_toxic: bool) -> str:
        phrases = (
            ["grrk", "you {} blarg"] if is_toxic else ["blarg {} you", "you blarg"]
        )
        phrase = rng.choice(phrases).format(random_text(rng, 1))
        return f"{random_text(rng, 10)} {phrase} {random_text(rng, 10)}"

    targets = [n % 3 == 0 for n in range(3000)]
    labels_df = labels(enumerate(map(int, targets)))
    model = fit_toxicity(
        documents(map(make_text, targets)), labels_df, FtrlConfig(shard_examples=1000)
    )
    assert len(model.features) < 500

    clean = [
        *EDGE_CASE_TEXTS,
        *(make_text(False) for _ in range(50)),
        (None, "twice"),
        (None, "twice"),
    ]
    toxic = [*(make_text(True) for _ in range(50)), "filler " * 200_000 + "GRRK!"]
    assert values(remove_toxic(documents(clean + toxic), model)) == values(
        documents(clean)
    )


def test_quality_score_matches_weighted_knn_vote(spark, documents, labels):
    rng = random.Random(2)

    def make_text(is_high_quality: bool) -> str:
        return random_text(rng, 40) + (
            "" if is_high_quality else " BUY!!" * rng.randrange(20)
        )

    targets = [n % 2 for n in range(120)]
    config = QualityModelConfig(dimensions=16, neighbours=5, max_examples=100)
    model = fit_quality(
        documents(map(make_text, targets)), labels(enumerate(targets)), config
    )
    assert model.vectors.shape == (100, 16)

    texts = [*(make_text(n % 2) for n in range(300)), random_text(rng, 100_000)]
    expected = []
    for vector in model.embed(pa.array(texts)):
        nearest = sorted(zip(model.vectors @ vector, model.labels), reverse=True)[:5]
        similarities, votes = np.transpose(nearest)
        expected.append(np.average(votes, weights=similarities**config.sharpness))
    scored = predict_labels(documents([*texts, None, " "]), model.score(spark), 0.3)
    expected += [model.labels.mean()] * 2
    assert [score for _, score in values(scored, "doc_id", "score")] == pytest.approx(
        expected, abs=1e-4
    )


def test_knn_vote_includes_all_tied_neighbours(documents, labels):
    labels_df = labels([(0, 1), (1, 0), (2, 0), (3, 0)])
    model = fit_quality(
        documents(["the same"] * 4), labels_df, QualityModelConfig(neighbours=1)
    )
    assert model.scores(pa.array(["the same"] * 2)).to_pylist() == [0.25, 0.25]


@pytest.mark.parametrize(
    ("fit", "score", "without_evidence"),
    [(fit_quality, 0.5, 0.5), (fit_toxicity, 0.0, 0.12)],
)
def test_empty_training_data_yields_baseline_scores(
    spark, documents, labels, fit, score, without_evidence
):
    docs = documents([*EDGE_CASE_TEXTS, (None, "no id")])
    untrained_scorer = fit(documents([]), labels([])).score(spark)
    assert set(values(predict_labels(docs, untrained_scorer, 0.5), "score")) == {
        (score,)
    }
    assert values(predict_labels(documents([]), untrained_scorer, 0.5)) == []
    empty_text_scorer = fit(docs, labels([(0, 1), (1, 0)])).score(spark)
    scores = values(predict_labels(docs, empty_text_scorer, 0.5), "round(score, 2)")
    assert set(scores) == {(without_evidence,)}
