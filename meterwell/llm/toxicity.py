"""A toxicity classifier: logistic regression trained with FTRL-Proximal (McMahan et al., 2013).

Features indicate the presence of hashed unigrams, bigrams and one-word skip-grams. Word prefixes
are also included as stems, so the model generalizes across inflections. Learning rates are
per-coordinate, and L1 regularization leaves only a few hundred of two million weights nonzero.

A null or wordless text is scored by the intercept alone, so it is never toxic. With no labelled
examples every score is 0. Rows are scored independently, so duplicates get identical scores.
Texts are never truncated, extra columns are ignored, and an empty corpus returns no rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwell.llm.corpus import read_corpus
from meterwell.llm.scratch import ScratchDirectory
from meterwell.llm.training import (
    sample_labelled_examples,
    predict_labels,
    read_training_labels,
)
from meterwell.llm.words import (
    WHITESPACE_AND_PUNCTUATION,
    distinct,
    iter_chunks,
    splitmix64,
    split_words,
)

TOXICITY_THRESHOLD = 0.5

# Words and word pairs use separate hash spaces, or collisions with the far more numerous pairs
# would dominate the word features.
_HASH_BITS = 20
_INTERCEPT_INDEX = 2 << _HASH_BITS
_STEM_BYTES = 4
# Each task holds its examples' features in memory, so long texts are spread over more shards.
_SHARD_BYTES = 48 * 2**20
# Pair features are down-weighted relative to words (1) because they are numerous and mostly noise.
_PAIR_FEATURE_VALUE = 0.3
# Initial value and upper bound of the intercept in log-odds, so flagging a text requires evidence.
_MAX_INTERCEPT = -2


@dataclass(frozen=True)
class FtrlConfig:
    """Training hyperparameters.

    Attributes:
        alpha, beta: A weight's learning rate is alpha / (beta + sqrt(sum of squared gradients)).
        max_examples: Maximum number of labelled documents to train on, sampled by id hash.
        shard_examples: Examples per task. Each task trains a model, and their weights are averaged.
    """

    alpha: float = 1.0
    beta: float = 3.0
    l1: float = 5.0
    l2: float = 0.1
    epochs: int = 6
    max_examples: int = 60_000
    shard_examples: int = 10_000

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute weights from the paper's `z` and `n` accumulators. The intercept must be last."""
        thresholded_z = z - np.clip(z, -self.l1, self.l1)
        weights = -thresholded_z / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)
        weights[-1] = min(weights[-1], 0) + _MAX_INTERCEPT
        return weights


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (text index, feature index) pairs as parallel arrays, sorted by text."""
    words = split_words(pc.utf8_lower(texts), WHITESPACE_AND_PUNCTUATION)
    hashes = words.hashes()
    has_suffix = words.lengths > _STEM_BYTES
    stems = words.letters[words.starts[has_suffix, None] + np.arange(_STEM_BYTES)].view(
        "<u4"
    )
    hash_spaces = [
        [
            (words.text_of, hashes),
            (words.text_of[has_suffix], splitmix64(stems.ravel())),
        ],
        [words.grams(hashes, (0, 1)), words.grams(~hashes, (0, 2))],
    ]
    packed_keys = [
        text_indices << 32
        | space_index << _HASH_BITS
        | (ngram_hashes % 2**_HASH_BITS).astype(np.int64)
        for space_index, feature_groups in enumerate(hash_spaces)
        for text_indices, ngram_hashes in feature_groups
    ]
    unique_keys = distinct(
        np.concatenate([*packed_keys, np.arange(len(texts)) << 32 | _INTERCEPT_INDEX])
    )
    return unique_keys >> 32, unique_keys & 0xFFFFFFFF


def _values(features: np.ndarray) -> np.ndarray:
    return np.where(
        features >> _HASH_BITS == 1, np.float32(_PAIR_FEATURE_VALUE), np.float32(1)
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -35, 35)))


def _train_shard(
    batches: Iterator[pa.RecordBatch], ftrl: FtrlConfig
) -> Iterator[pa.RecordBatch]:
    """Run online FTRL updates over a shard's examples and yield the nonzero weights."""
    examples, labels = [], []
    for batch in batches:
        labels += batch["label"].to_pylist()
        for text_indices, features in map(
            _extract_features, iter_chunks(batch["text"])
        ):
            examples += np.split(
                features.astype(np.int32), np.flatnonzero(np.diff(text_indices)) + 1
            )

    all_z, all_n = np.zeros((2, _INTERCEPT_INDEX + 1), np.float32)
    for active_features, label in zip(examples * ftrl.epochs, labels * ftrl.epochs):
        z = all_z[active_features]
        n = all_n[active_features]
        values = _values(active_features)
        weights = ftrl.weights(z, n)
        gradients = (_sigmoid(weights @ values) - label) * values
        updated_n = n + gradients**2
        sigma = (np.sqrt(updated_n) - np.sqrt(n)) / ftrl.alpha
        all_z[active_features] = z + gradients - sigma * weights
        all_n[active_features] = updated_n

    weights = ftrl.weights(all_z, all_n)
    features = np.flatnonzero(weights)
    yield pa.record_batch(
        {"feature": features, "weight": weights[features] * _values(features)}
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse linear model: features with nonzero weights and their log-odds contributions."""

    features: np.ndarray
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> pa.Array:
        dense_weights = np.zeros(_INTERCEPT_INDEX + 1, np.float32)
        dense_weights[self.features] = self.weights
        chunks = map(_extract_features, iter_chunks(texts))
        logits = [
            np.bincount(text_indices, dense_weights[features])
            for text_indices, features in chunks
        ]
        return pa.array(_sigmoid(np.concatenate(logits)).round(12))

    def score(self, spark: SparkSession, text: Column | str = "text") -> Column:
        """Return a column with the probability that `text` is toxic."""
        broadcast_model = spark.sparkContext.broadcast((self.features, self.weights))
        score_udf = F.arrow_udf(
            lambda texts: ToxicityModel(*broadcast_model.value).scores(texts), "double"
        )
        return score_udf(F.make_valid_utf8(text))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, ftrl: FtrlConfig = FtrlConfig()
) -> ToxicityModel:
    """Train on the `docs` whose `doc_id` has a `label`: 1 for toxic, 0 for clean."""
    with ScratchDirectory(docs.sparkSession) as scratch:
        examples = scratch.table(
            sample_labelled_examples(docs, labels, ftrl.max_examples)
        )
        n_examples, n_bytes = examples.agg(
            F.count("*"), F.sum(F.octet_length("text"))
        ).first()
        n_shards = math.ceil(
            max(n_examples / ftrl.shard_examples, (n_bytes or 0) / _SHARD_BYTES)
        )
        if n_shards == 0:
            return ToxicityModel(np.array([_INTERCEPT_INDEX]), np.array([-np.inf]))
        weights = (
            examples.repartitionById(
                n_shards, F.pmod("draw", F.lit(n_shards)).cast("int")
            )
            .sortWithinPartitions("draw")
            .select(F.make_valid_utf8("text").alias("text"), "label")
            .mapInArrow(partial(_train_shard, ftrl=ftrl), "feature long, weight float")
            .groupBy("feature")
            .agg((F.sum("weight") / n_shards).alias("weight"))
            .toArrow()
        )
    return ToxicityModel(*(column.to_numpy() for column in weights.columns))


def remove_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows of `docs` that score below `threshold`."""
    return docs.filter(model.score(docs.sparkSession) < threshold)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a toxicity model on the training split and score every document."""
    docs = read_corpus(spark, data_dir)
    model = fit_toxicity(docs, read_training_labels(spark, data_dir, "toxic"))
    return predict_labels(docs, model.score(spark), TOXICITY_THRESHOLD)
