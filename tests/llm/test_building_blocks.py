"""Test tokenization, hashing, running totals and connected components against pure Python."""

from __future__ import annotations

import random
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sonolake.llm import blocking, words
from sonolake.llm.components import connected_components, find_local_roots
from sonolake.llm.frames import with_running_totals
from tests.llm import support
from tests.support import assert_same_rows, configured, collect_tuples

deterministic_settings = settings(database=None, deadline=None, derandomize=True)
texts_strategy = st.lists(
    st.text("abAB1 \t\n\r\x0b\x00\xa0.éÉ語😀́", max_size=60), max_size=6
)


def to_token_lists(tokenized: words.Words) -> list[list[str]]:
    tokens = tokenized.strings(np.arange(len(tokenized.starts))).to_pylist()
    return [tokens[start:end] for start, end in pairwise(tokenized.bounds)]


@deterministic_settings
@given(texts_strategy)
def test_tokenizers_match_reference_patterns(texts):
    column = pa.array(["left out", *texts])[1:]
    assert to_token_lists(words.tokenize_whitespace(column)) == [
        support.whitespace_tokenize(t) for t in texts
    ]
    expected = [regex.findall(r"[\p{L}\p{M}\p{N}]+", text.lower()) for text in texts]
    assert to_token_lists(words.tokenize_letters(column, digits=True)) == expected


@deterministic_settings
@given(texts_strategy, st.integers(1, 4))
def test_hashed_shingles_preserve_intersection_sizes(texts, width):
    hashed_sets = words.shingle_sets(pa.array(texts, pa.string()), width)
    reference_sets = [
        support.shingle_set(support.whitespace_tokenize(text), width) for text in texts
    ]
    for i, left in enumerate(reference_sets):
        for j, right in enumerate(reference_sets):
            assert len(np.intersect1d(hashed_sets[i], hashed_sets[j])) == len(
                left & right
            )


def test_word_hash_depends_on_last_character_at_any_length():
    distinct_words = [
        stem * n + suffix for stem in "a\0" for n in range(1, 70) for suffix in "xy\0"
    ]
    hashes = words.tokenize_whitespace(
        pa.array([" ".join(distinct_words)] * 2)
    ).hashes()
    assert len(set(hashes[0])) == len(distinct_words) and (hashes[0] == hashes[1]).all()


@deterministic_settings
@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), max_size=40))
def test_local_root_is_smallest_node_in_component(edges):
    src, dst = np.array(edges, np.int64).reshape(-1, 2).T
    assert find_local_roots(src, dst, 30).tolist() == list(
        support.find_connected_components(range(30), edges).values()
    )


@deterministic_settings
@given(st.lists(st.integers(-3, 3), max_size=20), st.integers(1, 5))
def test_cells_are_not_split_across_batches(keys, batch_size):
    table = pa.table(
        {"cell": pa.array(sorted(keys), pa.int64()), "side": np.zeros(len(keys))}
    )
    actual = [
        batch["cell"][cell.start : cell.end].to_pylist()
        for batch, cells in blocking.align_batches_to_cells(
            table.to_batches(batch_size)
        )
        for cell in cells
    ]
    assert actual == [[key] * keys.count(key) for key in sorted(set(keys))]


def test_long_path_and_large_star_each_form_one_component(spark):
    path = random.Random(1).sample(range(-20, 40), 60)
    edges = [
        *pairwise(path),
        *((900, leaf) for leaf in range(100, 400)),
        (7, 7),
        (None, 3),
    ]
    components_df = connected_components(
        support.make_df(spark, edges, "a long, b long")
    )
    expected = support.find_connected_components(
        [*path, *range(100, 400), 900], edges[:-1]
    )
    assert dict(collect_tuples(components_df)) == {
        node: root for node, root in expected.items() if node != root
    }


def test_running_totals_span_partitions(spark):
    with configured(spark, support.NO_COALESCE_CONF):
        totals_df = with_running_totals(
            spark.range(500), [F.desc("id")], total=F.col("id")
        )
        descending_ids = range(499, -1, -1)
        assert_same_rows(totals_df, zip(descending_ids, accumulate(descending_ids)))
