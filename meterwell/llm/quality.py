"""A k-nearest-neighbours document quality classifier in a latent semantic space.

A text's terms are its hashed words and word shapes, such as "upper case, ends in a symbol" or
"repeats the previous word". They are weighted by inverse document frequency (IDF) over the whole
corpus and projected onto the top singular vectors of the labelled examples. The example vectors are
broadcast, and documents are compared with all of them in batches.

A text that is similar to no example, such as a null or blank one, gets the mean label. With no
examples, every score is 0.5. All examples tied with the k-th neighbour vote. Rows are scored
independently, so duplicate rows get equal scores. Texts are never truncated, other columns are
ignored, and an empty corpus produces no rows.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwell.llm.corpus import read_corpus
from meterwell.llm.scratch import ScratchDirectory
from meterwell.llm.training import (
    sample_labelled_examples,
    predict_labels,
    read_training_labels,
    sum_over_partitions,
)
from meterwell.llm.words import iter_chunks, splitmix64, split_words

QUALITY_THRESHOLD = 0.3

_WORD_TERMS, _SHAPE_TERMS = 3072, 1024
_NUM_TERMS = _WORD_TERMS + _SHAPE_TERMS
_POWER_ITERATIONS = 3
_TIE_TOLERANCE = 1e-6

# Character classes for word shape features. All other characters are treated as lower case.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    string.punctuation,
    ".,;:'\"()-",
    "!?",
)


@dataclass(frozen=True)
class QualityModelConfig:
    """Hyperparameters for the quality model.

    Attributes:
        sharpness: Exponent applied to a neighbour's cosine similarity to get its vote weight.
        max_examples: Maximum number of labelled documents, sampled by a hash of the id. Together
            with `dimensions` it bounds the broadcast size: 2.6 MB by default.
    """

    dimensions: int = 64
    neighbours: int = 15
    sharpness: float = 8.0
    max_examples: int = 10_000


def _count_terms(texts: pa.Array) -> np.ndarray:
    words = split_words(texts)
    hashes = words.hashes()
    class_by_byte = np.ones(256, np.uint8)
    for bit, characters in enumerate(_CHARACTER_CLASSES, start=1):
        class_by_byte[list(characters.encode())] = 1 << bit
    char_classes = class_by_byte.take(words.letters)

    is_repeat = np.zeros(len(hashes), np.int64)
    is_repeat[1:] = (hashes[1:] == hashes[:-1]) & (np.diff(words.text_of) == 0)
    shapes = is_repeat << 8 | char_classes[words.starts]
    shapes = shapes << 8 | char_classes[words.starts + words.lengths - 1]
    shapes = splitmix64(
        shapes << 8 | np.bitwise_or.reduceat(char_classes, words.starts)
    )

    terms = np.append(hashes % _WORD_TERMS, _WORD_TERMS + shapes % _SHAPE_TERMS).astype(
        np.int64
    )
    flat_indices = np.tile(words.text_of, 2) * _NUM_TERMS + terms
    return np.bincount(flat_indices, minlength=len(texts) * _NUM_TERMS).reshape(
        -1, _NUM_TERMS
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _compute_tfidf(texts: pa.Array, rarity: np.ndarray) -> np.ndarray:
    """Compute TF-IDF vectors from the IDF weights `rarity`, weighting words and shapes equally."""
    tfidf = np.sqrt(_count_terms(texts), dtype=np.float32) * rarity
    return np.hstack([_l2_normalize(part) for part in np.hsplit(tfidf, [_WORD_TERMS])])


def _iter_text_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
    return (texts for batch in batches for texts in iter_chunks(batch["text"]))


def _count_document_frequencies(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    """Return each term's document frequency, followed by the total document count."""
    chunk_counts = (
        np.append((_count_terms(t) > 0).sum(axis=0), len(t))
        for t in _iter_text_chunks(batches)
    )
    return sum(chunk_counts, np.zeros(_NUM_TERMS + 1))


def _run_power_iteration(
    batches: Iterator[pa.RecordBatch], rarity: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    blocks = (
        _compute_tfidf(texts, rarity).astype(np.float64)
        for texts in _iter_text_chunks(batches)
    )
    return sum((block.T @ (block @ basis) for block in blocks), np.zeros(basis.shape))


def _project_to_latent_space(
    texts: pa.Array, rarity: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    return np.vstack(
        [
            _l2_normalize(_compute_tfidf(chunk, rarity) @ basis)
            for chunk in iter_chunks(texts)
        ]
    )


@dataclass(frozen=True)
class QualityModel:
    """A fitted k-NN model: IDF weights, latent basis, and the examples' unit vectors and labels."""

    rarity: np.ndarray
    basis: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int
    sharpness: float

    def embed(self, texts: pa.Array) -> np.ndarray:
        return _project_to_latent_space(texts, self.rarity, self.basis)

    def _vote(self, embeddings: np.ndarray) -> np.ndarray:
        similarities = embeddings @ self.vectors.T
        kth_idx = max(len(self.labels) - self.neighbours, 0)
        cutoff = (
            np.partition(similarities, kth_idx, axis=1)[:, kth_idx, None]
            - _TIE_TOLERANCE
        )
        text_idx, neighbour_idx = np.divmod(
            np.flatnonzero(similarities > cutoff.clip(0)), len(self.labels)
        )
        weights = (
            similarities[text_idx, neighbour_idx].astype(np.float64) ** self.sharpness
        )
        total_weight = np.bincount(text_idx, weights, len(embeddings))
        positive_weight = np.bincount(
            text_idx, weights * self.labels[neighbour_idx], len(embeddings)
        )
        return np.divide(
            positive_weight,
            total_weight,
            np.full(len(embeddings), self.labels.mean()),
            where=total_weight > 0,
        )

    def scores(self, texts: pa.Array, batch_size: int = 128) -> pa.Array:
        batches = np.split(self.embed(texts), range(batch_size, len(texts), batch_size))
        return pa.array(
            np.concatenate([self._vote(batch) for batch in batches]).round(5)
        )

    def score(self, spark: SparkSession, text: Column | str = "text") -> Column:
        """Return a score column: the weighted fraction of a text's neighbours labelled good."""
        if len(self.labels) == 0:
            return F.lit(0.5)
        broadcast_model = spark.sparkContext.broadcast(vars(self))
        return F.arrow_udf(
            lambda texts: QualityModel(**broadcast_model.value).scores(texts), "double"
        )(text)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    voting: QualityModelConfig = QualityModelConfig(),
) -> QualityModel:
    """Fit the model on the `docs` whose `doc_id` has a `label`: 1 for good, 0 for bad."""
    counts = sum_over_partitions(
        docs.select("text"), _count_document_frequencies, np.zeros(_NUM_TERMS + 1)
    )
    idf = (1 + np.log((1 + counts[-1]) / (1 + counts[:-1]))).astype(np.float32)

    with ScratchDirectory(docs.sparkSession) as scratch:
        examples = scratch.table(
            sample_labelled_examples(docs, labels, voting.max_examples)
        )
        basis = np.random.default_rng(0).standard_normal(
            (_NUM_TERMS, voting.dimensions)
        )
        for _ in range(_POWER_ITERATIONS):
            power_step = partial(_run_power_iteration, rarity=idf, basis=basis)
            gram_product = sum_over_partitions(
                examples, power_step, np.zeros(basis.shape)
            )
            singular_vectors, singular_values, _ = np.linalg.svd(
                gram_product, full_matrices=False
            )
            basis = singular_vectors * (singular_values > singular_values[0] * 1e-9)
        basis = basis.astype(np.float32)

        embed_udf = F.arrow_udf(
            lambda t: pa.array(list(_project_to_latent_space(t, idf, basis))),
            "array<float>",
        )
        embedded_examples = examples.select(
            "draw", "label", embed_udf("text").alias("vector")
        ).toArrow()

    embedded_examples = embedded_examples.sort_by("draw")
    vectors = (
        embedded_examples["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, voting.dimensions)
    )
    return QualityModel(
        idf,
        basis,
        vectors,
        embedded_examples["label"].to_numpy(),
        voting.neighbours,
        voting.sharpness,
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a k-NN model fitted without the held-out labels."""
    docs = read_corpus(spark, data_dir)
    model = fit_quality(docs, read_training_labels(spark, data_dir, "quality"))
    return predict_labels(docs, model.score(spark), QUALITY_THRESHOLD)
