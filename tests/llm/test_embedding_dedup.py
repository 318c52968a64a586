"""Test embedding deduplication against brute-force pairwise cosine similarity."""

from __future__ import annotations

import math

import numpy as np
import pytest

from sonolake.llm import embedding_dedup, queries
from sonolake.llm.embedding_dedup import LshParams, embedding_components
from tests.llm import support
from tests.llm.support import make_df, with_clashing_columns
from tests.support import assert_same_rows, configured, collect_tuples

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def test_dense_clusters_spanning_blocks_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK_VECTORS", 32)
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(80, 32))[[0] * 200 + [*range(80)] * 5]
    vectors = centroids + rng.normal(size=centroids.shape) * rng.uniform(
        0, 0.2, (600, 1)
    )
    vectors[:40], labels = vectors[0], rng.choice([1, 1, 1, 2], 600)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    roots = support.find_connected_components(
        range(600), np.argwhere(adjacency).tolist()
    )
    expected = [
        (n, int(adjacency[n].sum()) - 1, roots[n], roots[n] == n) for n in range(600)
    ]
    embeddings_df = make_df(
        spark, zip(range(600), vectors.tolist(), labels.tolist()), EMBEDDINGS_SCHEMA
    )
    with configured(spark, support.NO_BROADCAST_CONF):
        assert_same_rows(
            embedding_components(with_clashing_columns(embeddings_df)), expected
        )


def test_matches_pairs_just_above_threshold_and_none_below(spark):
    rng, rows = np.random.default_rng(1), []
    for pair_id in range(1000):
        base, orthogonal = np.linalg.qr(rng.normal(size=(48, 2)))[0].T
        cosine = 0.98 + (1e-9 if pair_id % 2 else -1e-9)
        rotated = cosine * base + math.sqrt(1 - cosine**2) * orthogonal
        rows += [
            (2 * pair_id, base.tolist(), 0),
            (2 * pair_id + 1, (7 * rotated).tolist(), 0),
        ]
    components_df = embedding_components(
        make_df(spark, rows, EMBEDDINGS_SCHEMA), label_col=None
    )
    matched_pair_ids = [
        vec_id // 2
        for vec_id, _, _, is_kept in collect_tuples(components_df)
        if not is_kept
    ]
    assert (
        all(pair_id % 2 for pair_id in matched_pair_ids)
        and len(matched_pair_ids) >= 495
    )


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(2 * invalid_vectors)]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0, 0.0], 1)]
    expected = [(vec_id, 0, vec_id, True) for vec_id, *_ in rows] + [
        (None, 0, None, True)
    ]
    rows += [
        (30, [1e300, 2e300], 1),
        *[(31, [1e-300, 2e-300], 1)] * 2,
        (None, [1.0, 2.0], 1),
    ]
    expected += [(30, 1, 30, True), (31, 1, 30, False)]
    assert_same_rows(
        embedding_components(make_df(spark, rows, EMBEDDINGS_SCHEMA)), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert embedding_components(make_df(spark, [], EMBEDDINGS_SCHEMA)).collect() == []


def test_lsh_projections_and_tables_grow_with_vector_count():
    small_params, large_params = (
        LshParams.tuned(0.98, 0.999, n) for n in (10**3, 10**9)
    )
    assert (
        small_params.projections < large_params.projections
        and small_params.tables < large_params.tables < 300
    )
    assert small_params.width == pytest.approx(1)


def test_query_matches_reference_sql(spark, corpus):
    expected = support.run_plain_sql(corpus, "similar_embeddings")
    actual = queries.similar_embeddings(spark, corpus).toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)
