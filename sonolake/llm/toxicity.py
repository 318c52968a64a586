"""Toxicity classification with FTRL-proximal logistic regression (McMahan et al., KDD 2013).

Features are hashed binary indicators for unigrams, bigrams and one-word skip-bigrams. Word prefixes
are also included to cover the many inflections of an insult. Each feature has its own learning
rate, and the L1 penalty leaves all but a few thousand weights at exactly zero, so the model is a
small table.

Long texts are scored in overlapping windows, so the same density of insults gets the same score at
any length. The final score is the maximum rolling mean of the window scores: a single window would
cause false positives in long clean texts, and an overall mean would let clean text mask a toxic
section.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sonolake.llm.batches import rebatch_by_bytes, with_text_columns
from sonolake.llm.frames import select_id_and_text, unused_column_name
from sonolake.llm.words import (
    RaggedArray,
    Words,
    sizes_to_bounds,
    tokenize_letters,
    mix64,
    concat_ranges,
)
from sonolake.operators.scale import materialize_with_metrics
from sonolake.runtime import Batches, map_batches

# Unigrams and prefixes hash into the lower half of the feature space, bigrams into the upper half.
HASH_BITS = 21
BIAS_INDEX = 2 << HASH_BITS
STEM_BYTES = (4, 5, 6, 7)
# Most bigrams occur once. A small value makes them need more evidence to get a nonzero weight.
BIGRAM_VALUE = 0.25
# A large value lets the bias, rather than common words, learn the base rate of toxic texts.
BIAS_VALUE = 2.0
# Scoring window size in words. Training uses whole texts, since labels are per document; for longer
# texts, feature values scale with the inverse square root of the length to limit accumulated noise.
FULL_VALUE_WORDS = 200
WINDOW_STRIDE = FULL_VALUE_WORDS // 2
# About 1,000 words. An isolated word falls in two windows, under a quarter of those averaged.
ROLLING_MEAN_WINDOWS = 9


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the toxicity model.

    Attributes:
        max_rows: Maximum number of labelled training rows, sampled by id hash.
        shard_rows: Rows per task. Shards are trained in parallel and their weights are averaged.
        epochs: Passes over a shard. A small shard gets up to three times as many.
        alpha, beta: A feature's learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``.
        l1, l2: Regularization strengths.
    """

    max_rows: int = 40_000
    shard_rows: int = 4_000
    epochs: int = 4
    alpha: float = 1.5
    beta: float = 1.0
    l1: float = 4.0
    l2: float = 0.01


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    training: TrainingConfig = TrainingConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> DataFrame:
    """Train the model deterministically and return its nonzero weights as ``(feature, weight)``.

    A label above 0 means toxic. Null labels and labels without a document are ignored. An id with
    multiple labels is toxic if any of them is, and an id with multiple texts uses the
    lexicographically greatest. The model is empty if there are no examples.
    """
    doc_labels = labels.select(
        F.col(id_col).cast("long"), F.col(label_col).cast("double") > 0
    )
    doc_labels = (
        doc_labels.toDF("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic"))
    )
    # Downsample first, so the single task applying the limit receives little more than the sample.
    sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(max(doc_labels.count(), 1)))
    sample = doc_labels.toDF("doc_id", "toxic").filter(
        sample_key < 2 * training.max_rows
    )
    sample = sample.orderBy(sample_key, "doc_id").limit(training.max_rows)
    texts = select_id_and_text(docs, id_col, text_col).join(
        F.broadcast(sample), "doc_id"
    )
    examples, metrics = materialize_with_metrics(
        texts.groupBy("doc_id", "toxic").agg(F.max("text").alias("text")), n="count(*)"
    )
    n_shards = max(math.ceil(metrics["n"] / training.shard_rows), 1)
    epochs = round(
        training.epochs * min(max(training.shard_rows / max(metrics["n"], 1), 1), 3)
    )
    sharded_examples = (
        examples.withColumn("shard", F.pmod(F.hash("doc_id"), F.lit(n_shards)))
        .repartitionById(n_shards, "shard")
        .withColumn("epoch", F.explode(F.sequence(F.lit(1), F.lit(epochs))))
        .sortWithinPartitions("shard", "epoch", F.xxhash64("doc_id", "epoch"))
    )
    weights = map_batches(
        sharded_examples, partial(_fit_shards, training), "feature int, weight double"
    )
    # Sum as decimals so the result does not depend on row order.
    mean = F.sum(F.col("weight").cast("decimal(18, 9)")).cast("double") / n_shards
    return weights.groupBy("feature").agg(mean.alias("weight"))


def score_toxicity(
    docs: DataFrame,
    model: DataFrame,
    *,
    text_col: str = "text",
    score_col: str = "score",
) -> DataFrame:
    """Add each text's toxicity probability as ``score_col``, replacing the column if it exists.

    Texts are never truncated; the score is that of the most toxic span of about 1,000 words.
    Null texts and texts without words get the bias-only probability, and an empty model scores
    every row as 0. Rows are scored independently, so duplicate rows get equal scores and an empty
    input returns an empty result.
    """
    # Safe to collect: the model has at most one row per feature.
    columns = [
        column.to_numpy()
        for column in model.select("feature", "weight").toArrow().columns
    ]
    score_fn = partial(_score_texts, docs.sparkSession.sparkContext.broadcast(columns))
    return with_text_columns(docs, text_col, score_fn, f"`{score_col}` double")


def drop_toxic(
    docs: DataFrame, model: DataFrame, threshold: float = 0.3, *, text_col: str = "text"
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, preserving the input schema."""
    score_col = unused_column_name(docs)
    scored = score_toxicity(docs, model, text_col=text_col, score_col=score_col)
    return scored.filter(F.col(score_col) < threshold).drop(score_col)


class FtrlOptimizer:
    """FTRL-proximal optimizer that tracks per-feature sums of adjusted and squared gradients."""

    def __init__(self, training: TrainingConfig, n_features: int) -> None:
        self._training = training
        self._z, self._n = np.zeros((2, n_features), np.float32)

    def learn(self, features: np.ndarray, values: np.ndarray, label: float) -> None:
        """Update the state with one example. ``features`` must not contain duplicates."""
        z, n = self._z[features], self._n[features]
        weights = self._weights(z, n)
        gradients = values * np.float32(_sigmoid(weights @ values) - label)
        updated_n = n + gradients**2
        self._n[features] = updated_n
        sigma = (np.sqrt(updated_n) - np.sqrt(n)) / self._training.alpha
        self._z[features] = z + gradients - sigma * weights

    def model(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the feature indices and values of the nonzero weights."""
        features = np.flatnonzero(np.abs(self._z) > self._training.l1)
        return features, self._weights(self._z[features], self._n[features])

    def _weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        config = self._training
        return (z.clip(-config.l1, config.l1) - z) / (
            (config.beta + np.sqrt(n)) / config.alpha + config.l2
        )


def _fit_shards(training: TrainingConfig, batches: Batches) -> Batches:
    for _, examples in groupby(_iter_examples(batches), itemgetter(0)):
        optimizer = FtrlOptimizer(training, BIAS_INDEX + 1)
        for _, *example in examples:
            optimizer.learn(*example)
        features, weights = optimizer.model()
        yield pa.record_batch(
            {"feature": features.astype("i4"), "weight": weights.astype("f8")}
        )


def _iter_examples(
    batches: Batches,
) -> Iterator[tuple[int, np.ndarray, np.ndarray, bool]]:
    for batch in rebatch_by_bytes(batches):
        words = tokenize_letters(batch["text"], digits=True)
        features, values = _extract_features(
            words, words.bounds[:-1], np.diff(words.bounds)
        )
        shards, labels = batch["shard"].to_pylist(), batch["toxic"].to_pylist()
        yield from (
            (shards[i], features[i], values[i], labels[i]) for i in range(len(batch))
        )


def _score_texts(model: Broadcast, texts: pa.Array) -> list[pa.Array]:
    model_features, model_weights = model.value
    if not len(model_features):
        return [pa.repeat(0.0, len(texts))]
    weights = np.zeros(BIAS_INDEX + 1, np.float32)
    weights[model_features] = model_weights
    words = tokenize_letters(texts, digits=True)
    starts, sizes = _sliding_windows(words)
    features, values = _extract_features(words, starts.values, sizes)
    terms = np.multiply(weights[features.values], values.values, dtype=np.float64)
    probabilities = _sigmoid(RaggedArray(terms, features.bounds).sums())
    return [pa.array(_max_rolling_mean(RaggedArray(probabilities, starts.bounds)))]


def _sliding_windows(words: Words) -> tuple[RaggedArray, np.ndarray]:
    """Return the start offsets and sizes of evenly spaced windows covering each text."""
    lengths = np.diff(words.bounds)
    max_offsets = np.maximum(lengths - FULL_VALUE_WORDS, 0)
    n_steps = -(-max_offsets // WINDOW_STRIDE)
    steps = RaggedArray(
        concat_ranges(np.zeros_like(n_steps), n_steps + 1), sizes_to_bounds(n_steps + 1)
    )
    text_ids = steps.owners
    starts = words.bounds[text_ids] + steps.values * max_offsets[
        text_ids
    ] // np.maximum(n_steps[text_ids], 1)
    return RaggedArray(starts, steps.bounds), (lengths - max_offsets)[text_ids]


def _max_rolling_mean(scores: RaggedArray) -> np.ndarray:
    """Return each list's maximum rolling mean over ``ROLLING_MEAN_WINDOWS`` values (all if fewer)."""
    widths = np.minimum(scores.sizes, ROLLING_MEAN_WINDOWS)
    counts = scores.sizes - widths + 1
    starts = concat_ranges(scores.bounds[:-1], counts)
    sizes = np.repeat(widths, counts)
    means = (
        RaggedArray(
            scores.values[concat_ranges(starts, sizes)], sizes_to_bounds(sizes)
        ).sums()
        / sizes
    )
    return np.maximum.reduceat(means, sizes_to_bounds(counts)[:-1])


def _extract_features(
    words: Words, starts: np.ndarray, sizes: np.ndarray
) -> tuple[RaggedArray, RaggedArray]:
    """Return the distinct features, including the bias, and their values for each word range."""
    hashes = words.hashes()
    term_hashes = [
        hashes.values,
        *(mix64(words.stems(n).values + n) for n in STEM_BYTES),
    ]
    columns = [term_hash >> (64 - HASH_BITS) for term_hash in term_hashes]
    remaining = np.repeat(hashes.bounds[1:], hashes.sizes) - np.arange(
        len(hashes.values)
    )
    for offset in (1, 2):
        next_hashes = np.where(remaining > offset, np.roll(hashes.values, -offset), 0)
        bigram_hashes = mix64(hashes.values * (2 * offset + 1) + next_hashes)
        columns.append(bigram_hashes >> (64 - HASH_BITS) | 1 << HASH_BITS)
    stacked = np.stack(columns, axis=1, dtype=np.int32, casting="unsafe")
    range_features = stacked.take(concat_ranges(starts, sizes), axis=0)
    feature_sets = RaggedArray(
        range_features.ravel(), sizes_to_bounds(sizes) * len(columns)
    ).as_sets()
    scales = np.sqrt(FULL_VALUE_WORDS / np.maximum(sizes, FULL_VALUE_WORDS))
    values = np.repeat(scales.astype(np.float32), feature_sets.sizes)
    values[feature_sets.values >= 1 << HASH_BITS] *= BIGRAM_VALUE
    ends = feature_sets.bounds[1:]
    bounds = feature_sets.bounds + np.arange(len(feature_sets) + 1)
    features = np.insert(feature_sets.values, ends, BIAS_INDEX)
    values = np.insert(values, ends, BIAS_VALUE)
    return RaggedArray(features.astype(np.intp), bounds), RaggedArray(values, bounds)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.maximum(logits, -30)))
