"""The toxicity model learns unigram, bigram and skip-gram features and stays sparse."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from sonolake.llm import queries
from sonolake.llm.toxicity import (
    FtrlOptimizer,
    TrainingConfig,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from sonolake.operators.scale import materialize
from tests.llm.support import make_df, make_text, read_table_rows, with_clashing_columns
from tests.support import assert_same_rows, collect_tuples

LABELS_SCHEMA = "doc_id long, toxic int"
# Synthetic insults, and benign phrases built from the same words.
TOXIC_PHRASES = ["you gormwit", "wet {} sock", "soggy biscuit"]
BENIGN_PHRASES = ["you", "sock {} wet", "biscuit soggy"]


def example(n: int) -> tuple[int, str]:
    phrase = (TOXIC_PHRASES if n % 2 else BENIGN_PHRASES)[n // 2 % 3].format(
        make_text(f"gap {n}", 1)
    )
    return n, f"{make_text(n, 4)} {phrase} {make_text(-n, 4)}"


@pytest.fixture(scope="module")
def model(spark):
    docs = make_df(
        spark, [*map(example, range(1500)), example(0), (2000, None), (None, "text")]
    )
    labels = [(n, n % 2) for n in range(1500)]
    labels += [(1, 0), (2, None), (None, 1), (2000, 0), (9999, 1)]
    labels = with_clashing_columns(make_df(spark, labels, LABELS_SCHEMA))
    return materialize(
        train_toxicity_model(
            with_clashing_columns(docs), labels, TrainingConfig(shard_rows=800)
        )
    )


def test_ftrl_matches_published_update_rule():
    config = TrainingConfig(alpha=0.5, beta=1, l1=0.3, l2=0.1)
    rng = random.Random(0)
    optimizer = FtrlOptimizer(config, 6)
    z = [0.0] * 6
    n = [0.0] * 6

    def compute_weight(i: int) -> float:
        denominator = (config.beta + math.sqrt(n[i])) / config.alpha + config.l2
        return (
            0
            if abs(z[i]) <= config.l1
            else -(z[i] - math.copysign(config.l1, z[i])) / denominator
        )

    for _ in range(60):
        features = {i: rng.random() for i in rng.sample(range(5), 3)}
        probability = 1 / (
            1 + math.exp(-sum(compute_weight(i) * x for i, x in features.items()))
        )
        for i, x in features.items():
            gradient = (probability - (0 in features)) * x
            sigma = (math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])) / config.alpha
            z[i], n[i] = z[i] + gradient - sigma * compute_weight(i), n[i] + gradient**2
        optimizer.learn(
            np.array(list(features)), np.float32(list(features.values())), 0 in features
        )
    expected = {i: compute_weight(i) for i in range(6) if compute_weight(i)}
    assert dict(zip(*optimizer.model())) == pytest.approx(expected, abs=1e-4)


def test_learns_unigrams_bigrams_and_skip_grams_with_sparse_weights(spark, model):
    filtered_df = drop_toxic(
        make_df(spark, map(example, range(3000, 3300))), model, 0.5
    )
    assert_same_rows(filtered_df, map(example, range(3000, 3300, 2)))
    assert model.count() < 200


def test_scores_edge_case_texts_and_does_not_truncate_long_texts(spark, model):
    long_text = make_text("long", 50_000)
    texts = [None, "", "?!", long_text, long_text, f"{long_text} you gormwit"]
    docs = with_clashing_columns(make_df(spark, enumerate(texts)))
    scored_df = score_toxicity(docs, model)
    scores = [
        score
        for _, score in sorted(collect_tuples(scored_df.select("doc_id", "score")))
    ]
    assert scored_df.columns == drop_toxic(docs, model).columns == docs.columns
    assert (
        0 < scores[0] == scores[1] == scores[2] < 1
        and scores[3] == scores[4] < scores[5]
    )


@pytest.mark.parametrize("n_words", [20_000, 200_000])
def test_long_text_toxicity_depends_on_content_not_length(spark, n_words):
    vocabulary = make_text("vocabulary", 3000).split()

    def generate_text(seed: int, length: int, is_toxic: bool) -> str:
        tokens = random.Random(seed).choices(vocabulary, k=length)
        if is_toxic:
            tokens[::60] = [TOXIC_PHRASES[0]] * len(tokens[::60])
        return " ".join(tokens)

    train_df = make_df(
        spark, [(n, generate_text(n, 150, n % 8 == 0)) for n in range(800)]
    )
    labels = make_df(spark, [(n, int(n % 8 == 0)) for n in range(800)], LABELS_SCHEMA)
    toxic = generate_text(1000, n_words, True)
    clean = generate_text(1001, n_words, False)
    docs = make_df(
        spark, enumerate([clean, toxic, f"{clean} {generate_text(1002, 1000, True)}"])
    )
    filtered_df = drop_toxic(docs, train_toxicity_model(train_df, labels), 0.3)
    assert_same_rows(filtered_df.select("doc_id"), [(0,)])


def test_training_on_bounded_sample_is_deterministic(spark):
    rows = [*map(example, range(400))]
    labels = make_df(spark, [(n, n % 2) for n in range(400)], LABELS_SCHEMA)
    first_model, second_model = (
        train_toxicity_model(
            make_df(spark, input_rows),
            labels,
            TrainingConfig(max_rows=200, shard_rows=70),
        )
        for input_rows in (rows, rows[::-1])
    )
    assert_same_rows(first_model, second_model, 0)


def test_empty_tables(spark, model):
    empty_model = train_toxicity_model(
        make_df(spark, []), make_df(spark, [], LABELS_SCHEMA)
    )
    assert_same_rows(
        score_toxicity(make_df(spark, [(1, "a")]), empty_model), [(1, "a", 0.0)]
    )
    assert score_toxicity(make_df(spark, []), model).collect() == []


def test_toxicity_query_ranks_held_out_toxic_documents_first(spark, corpus):
    labels = dict(read_table_rows(corpus, "labels", "doc_id", "toxic"))
    actual = collect_tuples(queries.document_toxicity(spark, corpus))
    assert len(actual) == len(read_table_rows(corpus, "documents", "doc_id"))
    assert all(predicted == (score >= 0.3) for *_, score, predicted in actual)
    held_out = np.array(
        [(labels[row[0]], row[2]) for row in actual if row[1] and row[0] in labels]
    )
    toxic_scores, clean_scores = (
        held_out[held_out[:, 0] == label, 1] for label in (1, 0)
    )
    assert (toxic_scores[:, None] > clean_scores).mean() >= 0.9
    assert (toxic_scores >= 0.3).mean() >= 0.5 and (clean_scores >= 0.3).mean() <= 0.05
