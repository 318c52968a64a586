"""Test that benchmark leaks are detected at any offset and clean documents are retained."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from sonolake.llm import queries
from sonolake.llm.decontamination import (
    SCAN_BATCH_WORDS,
    MatchConfig,
    contamination_report,
    drop_contaminated,
    find_leaks,
)
from sonolake.llm.simhash import (
    N_BLOCKS,
    COMPARISON_BATCH_SIZE,
    HammingIndex,
    WindowHasher,
)
from tests.llm.support import (
    make_df,
    make_text,
    shingle_set,
    read_table_rows,
    with_clashing_columns,
    make_words,
)
from tests.support import assert_same_rows, collect_tuples

ITEMS_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize("radius", [0, 2, 7, 11])
def test_hamming_index_matches_brute_force(radius):
    rng = np.random.default_rng(radius)
    indexed = rng.integers(0, 2**64, 200, np.uint64)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.permutation(64)[: n % 14]) for n in range(3000)
    ]
    probes = rng.choice(indexed, 3000) ^ np.array(flip_masks, np.uint64)
    expected = np.nonzero(np.bitwise_count(probes[:, None] ^ indexed) <= radius)
    batches = HammingIndex(indexed, radius).near(probes)
    assert {pair for batch in batches for pair in zip(*batch)} == set(zip(*expected))


def test_identical_fingerprints_yield_all_pairs_in_bounded_batches():
    indexed = np.full(500, 7, np.uint64)
    probes = np.full(1000, 7, np.uint64)
    seen = np.zeros((len(probes), len(indexed)), bool)
    for batch in HammingIndex(indexed, 3).near(probes):
        assert len(batch[0]) <= COMPARISON_BATCH_SIZE + N_BLOCKS * len(indexed)
        seen[batch] = True
    assert seen.all()


@pytest.mark.parametrize("width", [5, 255])
def test_fingerprints_match_bitwise_majority_vote(width):
    hashes = np.random.default_rng(0).integers(0, 2**64, 3000, np.uint64)
    starts = np.arange(0, 2700, 97)
    bits = np.arange(64, dtype=np.uint64)
    votes = np.array(
        [(hashes[s : s + width, None] >> bits & 1).sum(axis=0) for s in starts]
    )
    expected = ((2 * votes > width).astype(np.uint64) << bits).sum(axis=1)
    np.testing.assert_array_equal(
        WindowHasher(hashes).fingerprints(starts, width), expected
    )


def test_sharded_index_finds_exact_copies_at_any_length_and_offset(spark):
    items = [(n, make_text(f"item {n}", n)) for n in [*range(5, 70), 150, 400]]
    docs, expected = [], []
    for n, text in items:
        for offset in range(11):
            variant = text.upper().replace(" ", ",\n") if offset % 2 else text
            docs.append(
                (
                    len(docs),
                    f"{make_text(len(docs), offset)} {variant} {make_text(n, n % 3)}",
                )
            )
            expected.append((len(expected), n, 1.0, offset, offset + n))
    docs += [(-n, make_text(f"clean {n}", 300)) for n in range(1, 50)]
    config = MatchConfig(max_index_entries=150_000)
    assert_same_rows(
        find_leaks(make_df(spark, docs), make_df(spark, items, ITEMS_SCHEMA), config),
        expected,
    )


@pytest.mark.parametrize(("max_entries", "n_passes"), [(2400, 1), (2399, 2), (800, 3)])
def test_documents_are_scanned_once_per_index_shard(
    spark, capsys, max_entries, n_passes
):
    # A 20-word item is indexed at 6 shifts, with 4 entries per shift.
    rows = [(n, make_text(f"item {n}", 20)) for n in range(100)]
    config = MatchConfig(radius=3, max_index_entries=max_entries)
    leaks_df = find_leaks(
        make_df(spark, rows), make_df(spark, rows, ITEMS_SCHEMA), config
    )
    leaks_df.explain()
    assert capsys.readouterr().out.count("MapInArrow") == n_passes
    assert_same_rows(leaks_df, [(n, n, 1.0, 0, 20) for n in range(100)])


def test_finds_items_across_scan_batch_boundaries(spark):
    items = [(n, make_text(f"item {n}", 20)) for n in range(22)]
    stride = SCAN_BATCH_WORDS - 1
    text = (" " + "word " * (stride - 20)).join(item for _, item in items)
    leaks_df = find_leaks(
        make_df(spark, [(1, text)]), make_df(spark, items, ITEMS_SCHEMA)
    )
    assert_same_rows(
        leaks_df, [(1, n, 1.0, n * stride, n * stride + 20) for n in range(22)]
    )


def test_reports_exact_weighted_similarity_for_edited_copies(spark):
    prompt = make_words("prompt", 8)
    items = [[*prompt, *make_words(n, 25 + n % 40)] for n in range(200)]
    copies = [
        [*item[: n % 30], "changed", *item[n % 30 + 1 :]]
        for n, item in enumerate(items)
    ]
    docs = [
        (n, f"{make_text(-n, 50)} {' '.join(copy)} end")
        for n, copy in enumerate(copies)
    ]
    docs += [(-n, " ".join(items[n][:20])) for n in range(1, 30)]
    shingle_counts = Counter(s for item in items for s in shingle_set(item, 5))
    expected = {}
    for n, (item, copy) in enumerate(zip(items, copies)):
        idf_weights = {
            s: math.log1p(200 / shingle_counts[s]) for s in shingle_set(item, 5)
        }
        similarity = sum(idf_weights.get(s, 0) for s in shingle_set(copy, 5)) / sum(
            idf_weights.values()
        )
        if similarity >= 0.8:
            expected[n, n] = pytest.approx(similarity)
    benchmark_df = make_df(spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA)
    actual = collect_tuples(find_leaks(make_df(spark, docs), benchmark_df))
    assert all(expected[row[:2]] == row[2] for row in actual)
    assert len(actual) >= 0.98 * len(expected) > 150


@pytest.mark.parametrize("n_after", [0, 40], ids=["end", "middle"])
def test_finds_copies_truncated_to_threshold_at_any_offset(spark, n_after):
    items = {n: make_words(f"item {n}", n) for n in (25, 37, 52, 77, 110)}
    docs = []
    expected = []
    for n, item in items.items():
        length = math.ceil(0.8 * (n - 4)) + 4
        for offset in range(22):
            for copy in (item[:length], item[-length:]):
                tokens = [
                    *make_words(len(docs), offset),
                    *copy,
                    *make_words(-len(docs), n_after),
                ]
                expected.append((len(docs), n, offset, offset + length))
                docs.append((len(docs), " ".join(tokens)))
    benchmark_df = make_df(
        spark, [(n, " ".join(item)) for n, item in items.items()], ITEMS_SCHEMA
    )
    assert_same_rows(
        find_leaks(make_df(spark, docs), benchmark_df).drop("similarity"), expected
    )


def test_handles_edge_case_rows_and_ties(spark):
    item = make_text("item", 30)
    items = [(2, item), (1, item), (3, None), (4, ""), (5, "too short to tell")]
    rows = [
        (1, None),
        (2, ""),
        (3, "too short to tell"),
        (4, f"{make_text(0, 60_000)} {item} {item}"),
    ]
    docs_df = with_clashing_columns(
        make_df(spark, [*rows, (5, item), (5, item), (None, item)])
    )
    leaks_df = find_leaks(
        docs_df, with_clashing_columns(make_df(spark, items, ITEMS_SCHEMA))
    )
    assert_same_rows(
        leaks_df.filter("doc_id = 4"), [(4, n, 1.0, 60_000, 60_030) for n in (1, 2)]
    )
    expected = [(doc_id, False, 0, None, 0.0) for doc_id in (1, 2, 3)]
    expected += [(doc_id, True, 2, 1, 1.0) for doc_id in (4, 5, 5, None)]
    assert_same_rows(contamination_report(docs_df, leaks_df), expected)
    assert_same_rows(
        drop_contaminated(docs_df, leaks_df),
        docs_df.filter("doc_id < 4 OR doc_id IS NULL"),
    )


def test_empty_inputs_return_no_leaks(spark):
    rows = [(1, make_text(1, 30))]
    assert (
        find_leaks(make_df(spark, []), make_df(spark, rows, ITEMS_SCHEMA)).collect()
        == []
    )
    assert (
        find_leaks(make_df(spark, rows), make_df(spark, [], ITEMS_SCHEMA)).collect()
        == []
    )


def test_query_flags_documents_containing_benchmark_items(spark, corpus):
    def extract_shingles(text: str) -> set:
        return shingle_set(re.findall(r"[^\W_]+", text.lower()), 5)

    items = [
        extract_shingles(text)
        for (text,) in read_table_rows(corpus, "benchmark", "text")
    ]
    flags_by_id = {
        row[0]: row[1] for row in collect_tuples(queries.benchmark_leaks(spark, corpus))
    }
    assert any(flags_by_id.values())
    for doc_id, text in read_table_rows(corpus, "documents", "doc_id", "text"):
        doc_shingles = extract_shingles(text)
        assert flags_by_id.pop(doc_id) == any(
            len(item & doc_shingles) >= 0.8 * len(item) for item in items
        )
    assert not flags_by_id
