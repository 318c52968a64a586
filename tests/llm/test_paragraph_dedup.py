"""Test that duplicate paragraphs and passages are removed and all other text is preserved."""

from __future__ import annotations

import random
from collections import defaultdict
from functools import partial
from itertools import combinations, islice

import pyarrow as pa
import pytest

from sonolake.llm import paragraph_dedup, queries, set_join
from sonolake.llm.paragraph_dedup import BandingParams, remove_repeated_passages
from tests.llm import support
from tests.llm.support import (
    apply_random_edits,
    make_df,
    make_text,
    shingle_set,
    whitespace_tokenize,
    with_clashing_columns,
)
from tests.support import assert_same_rows, configured, collect_tuples


def brute_force_deduplicate(rows) -> list[tuple]:
    lines = {
        (doc_id, n): line
        for doc_id, text in rows
        for n, line in enumerate(text.splitlines(True))
    }
    shingles = {
        line_id: shingle_set(tokens, 5)
        for line_id, line in lines.items()
        if len(tokens := whitespace_tokenize(line)) >= 50
    }
    pairs = combinations(shingles, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b])
    ]
    roots = support.find_connected_components(lines, edges)
    matched_doc_ids = {line_id[0] for edge in edges for line_id in edge}
    return [
        (
            doc_id,
            doc_id in matched_doc_ids,
            "".join(
                line
                for line_id, line in lines.items()
                if line_id[0] == doc_id and roots[line_id] == line_id
            ),
        )
        for doc_id, _ in rows
    ]


def test_paragraph_dedup_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(set_join, "BLOCK_ITEMS", 16)
    rng = random.Random(0)

    def make_paragraph() -> str:
        seed = rng.random()
        copy = apply_random_edits(
            make_text(rng.choice([0, 0, 0, 1, 2, 3, 4, 5]), 90), rng.randrange(4), seed
        )
        return rng.choice(
            [copy, copy, make_text(seed, 70), "a short line that all have", ""]
        )

    rows = [
        (doc_id, "\n".join(make_paragraph() for _ in range(4)))
        for doc_id in rng.sample(range(999), 120)
    ]
    with configured(spark, support.NO_BROADCAST_CONF):
        deduped_df = remove_repeated_passages(
            with_clashing_columns(make_df(spark, rows)), floating=False
        )
        assert_same_rows(
            deduped_df.select("doc_id", "has_repeats", "text"),
            brute_force_deduplicate(rows),
        )


def test_lsh_banding_meets_target_recall_at_threshold(spark):
    texts = [make_text(n // 2, 84 if n % 2 else 104) for n in range(1000)]
    deduped_df = remove_repeated_passages(
        make_df(spark, enumerate(texts)), floating=False
    )
    assert BandingParams.tuned(0.8, 0.99) == (12, 5)
    assert 488 <= deduped_df.filter("text = ''").count() <= 500
    with pytest.raises(ValueError, match="recall"):
        BandingParams.tuned(0.01, 0.99)


def test_finds_passages_at_any_offset_and_preserves_edge_case_rows(spark):
    def make_doc(doc_id: int, passage: str) -> tuple:
        return (
            doc_id,
            f"{make_text(doc_id, 60 + doc_id % 17)} ({doc_id} {passage} {doc_id}) {make_text(-doc_id, 70)}",
        )

    passages = [make_text(f"passage {n}", 50).replace(" a", "\na") for n in range(40)]
    originals = [make_doc(100 + n, passage) for n, passage in enumerate(passages)]
    duplicates = [make_doc(200 + n, passage) for n, passage in enumerate(passages)]
    duplicates[0] = (200, f"{make_text('long', 50_000)} {passages[0]}")
    clean_docs = [make_doc(n, make_text("too short", 49)) for n in (1, 2)] + [
        (3, None),
        (4, ""),
        (5, "\n\n"),
    ]
    clean_docs += [(6, make_text(6, 80))] * 2 + [(None, originals[0][1])]
    actual = collect_tuples(
        remove_repeated_passages(make_df(spark, clean_docs + originals + duplicates))
    )

    unchanged = [
        (doc_id, (doc_id or 0) >= 100, 0, [], text or "")
        for doc_id, text in clean_docs + originals
    ]
    assert_same_rows([row for row in actual if (row[0] or 0) < 200], unchanged)
    deduped_rows = sorted(row for row in actual if (row[0] or 0) >= 200)
    for passage, (_, text), (_, _, n_bytes, (span,), deduped_text) in zip(
        passages, duplicates, deduped_rows
    ):
        removed_text = text.encode()[span["start"] : span["stop"]].decode()
        assert removed_text.strip() == passage
        assert deduped_text == text.replace(removed_text, "") and n_bytes == len(
            removed_text.encode()
        )


@pytest.mark.parametrize(
    "settings", [{}, support.NO_BROADCAST_CONF], ids=["small", "large"]
)
def test_removes_only_ngrams_seen_in_earlier_documents(spark, settings):
    rng, ngram_size = random.Random(1), 12
    pools = [[f"é{pool}-{n}" for n in range(60)] for pool in range(8)] + [["ha"] * 60]

    def make_tokens(row: int) -> list[str]:
        unique_tokens = [f"own{row}-{n}" for n in range(60)]
        passages = [
            rng.choice(pools)[rng.randrange(45) :][: rng.randrange(8, 22)]
            for _ in "abc"
        ]
        return sum(rng.sample([unique_tokens, *passages, passages[0]], 5), [])

    docs = [(rng.randrange(70), make_tokens(row)) for row in range(90)]
    docs += docs[:5]
    doc_ids_by_ngram = defaultdict(set)
    for doc_id, words in docs:
        for n in range(len(words) - ngram_size + 1):
            doc_ids_by_ngram[tuple(words[n : n + ngram_size])].add(doc_id)
    expected = []
    for doc_id, words in docs:
        other_doc_ids = [
            doc_ids_by_ngram[tuple(words[n : n + ngram_size])] - {doc_id}
            for n in range(len(words))
        ]
        duplicate_starts = [
            n
            for n, doc_ids in enumerate(other_doc_ids)
            if min(doc_ids, default=doc_id) < doc_id
        ]
        removed_positions = {
            n + offset for n in duplicate_starts for offset in range(ngram_size)
        }
        expected.append(
            (
                doc_id,
                any(other_doc_ids),
                [w for n, w in enumerate(words) if n not in removed_positions],
            )
        )

    with configured(spark, settings):
        docs_df = make_df(spark, [(doc_id, " ".join(words)) for doc_id, words in docs])
        actual = remove_repeated_passages(docs_df, min_words=ngram_size).collect()
    assert sorted((r.doc_id, r.has_repeats, r.text.split()) for r in actual) == sorted(
        expected
    )


@pytest.mark.parametrize(
    "settings", [{}, support.NO_BROADCAST_CONF], ids=["small", "large"]
)
def test_removes_near_duplicate_passages_of_short_paragraphs(spark, settings):
    def make_lines(
        seed: object, line_lengths: list[int], edit_positions: tuple[int, ...] = ()
    ) -> str:
        original = support.make_words(seed, sum(line_lengths))
        tokens = (
            "changed" if n in edit_positions else word
            for n, word in enumerate(original)
        )
        return "".join(
            " ".join(islice(tokens, length)) + "\n" for length in line_lengths
        )

    varied_lengths = [25, 48, 2, 21]
    uniform_lengths = [10] * 12
    verses = make_lines("verses", [2] * 100).splitlines(True)
    prefix = make_lines("before", [20, 20])
    suffix = make_lines("after", [20, 20])
    texts_by_id = {
        1: make_lines("whole", varied_lengths),
        2: make_lines("whole", varied_lengths, (35, 65)),
        3: make_lines(3, [15] * 3)
        + make_lines("inner", uniform_lengths)
        + make_lines(-3, [15] * 3),
        4: prefix + make_lines("inner", uniform_lengths, (25, 74, 119)) + suffix,
        # Text after a duplicate keeps its first occurrence, however much its line groups overlap.
        5: "".join(verses[:30]),
        6: "".join(verses),
        7: "".join(verses),
        8: make_lines("alone", [2] * 100),
        9: make_lines("too short", [7] * 7),
        10: make_lines("too short", [7] * 7),
    }
    with configured(spark, settings):
        actual = remove_repeated_passages(make_df(spark, texts_by_id.items())).collect()
    deduped_texts = {row.doc_id: row.text for row in actual}
    assert deduped_texts == texts_by_id | {
        2: "",
        4: prefix + suffix,
        6: "".join(verses[32:]),
        7: "",
    }
    assert {row.doc_id for row in actual if row.has_repeats} == set(range(1, 8))


def test_dense_cluster_of_short_paragraphs_avoids_pairwise_block_comparison(
    spark, monkeypatch
):
    original_verify = set_join.SetJoin._verify
    request_counts = []

    def spy_verify(join, requests, *args):
        request_counts.append(requests.count())
        return original_verify(join, requests, *args)

    monkeypatch.setattr(set_join.SetJoin, "_verify", spy_verify)
    monkeypatch.setattr(set_join, "BLOCK_ITEMS", 16)
    monkeypatch.setattr(paragraph_dedup, "CROWDED_BAND", 16, raising=False)
    copies = [
        apply_random_edits(make_text(0, 60), 1 + seed % 2, seed).split()
        for seed in range(600)
    ]
    copies += [
        apply_random_edits(make_text(1 + seed // 2, 60), seed % 2, seed).split()
        for seed in range(10)
    ]
    rows = [
        (doc_id, " ".join([*tokens[:30], "\n", *tokens[30:]]))
        for doc_id, tokens in enumerate(copies)
    ]
    docs_df = make_df(spark, rows).selectExpr("*", "hash(text) AS version")
    actual = paragraph_dedup._find_duplicate_groups(
        docs_df, set_join.Similarity(), 50, 0.99
    ).collect()

    pairs = combinations(enumerate(shingle_set(tokens, 5) for tokens in copies), 2)
    edges = [(a, b) for (a, x), (b, y) in pairs if 5 * len(x & y) >= 4 * len(x | y)]
    assert {row.doc_id for row in actual} == {
        doc_id for edge in edges for doc_id in edge
    }
    assert {row.doc_id for row in actual if not row.is_first} == {
        later_id for _, later_id in edges
    }
    assert sum(request_counts) < 15 * len(rows)


def test_dense_cluster_with_attached_chain_uses_one_join_and_small_broadcasts(
    spark, monkeypatch
):
    original_repeats = set_join.SetJoin.repeats
    original_broadcast = spark.sparkContext.broadcast
    joins = []
    broadcast_sizes = []

    def spy_repeats(join, column):
        joins.append(join)
        return original_repeats(join, column)

    def spy_broadcast(value):
        broadcast_sizes.append(value.nbytes)
        return original_broadcast(value)

    monkeypatch.setattr(set_join.SetJoin, "repeats", spy_repeats)
    monkeypatch.setattr(spark.sparkContext, "broadcast", spy_broadcast)
    monkeypatch.setattr(paragraph_dedup, "CROWDED_BAND", 8)
    # Each text in the chain matches only its neighbours, and the first is in the dense cluster.
    chain = [
        support.make_words("chain", 400)[start : start + 80]
        for start in range(0, 300, 5)
    ]
    copies = [
        apply_random_edits(" ".join(chain[0]), 1, seed).split() for seed in range(100)
    ] + chain
    rows = [
        (doc_id, " ".join([*tokens[:40], "\n", *tokens[40:]]))
        for doc_id, tokens in enumerate(copies)
    ]
    docs_df = make_df(spark, rows).selectExpr("*", "hash(text) AS version")
    actual = paragraph_dedup._find_duplicate_groups(
        docs_df, set_join.Similarity(), 50, 0.99
    ).collect()

    pairs = combinations(enumerate(shingle_set(tokens, 5) for tokens in copies), 2)
    edges = [(a, b) for (a, x), (b, y) in pairs if 5 * len(x & y) >= 4 * len(x | y)]
    assert {row.doc_id for row in actual} == {
        doc_id for edge in edges for doc_id in edge
    }
    assert {row.doc_id for row in actual if not row.is_first} == {
        later_id for _, later_id in edges
    }
    assert len(joins) == 1 and 0 < sum(broadcast_sizes) < 100 * len(rows)


def test_comparisons_scale_linearly_with_cluster_size(spark, monkeypatch):
    original_verify = set_join.SetJoin._verify
    request_counts = []

    def spy_verify(join, requests, *args):
        request_counts[-1] += requests.count()
        return original_verify(join, requests, *args)

    monkeypatch.setattr(set_join.SetJoin, "_verify", spy_verify)
    monkeypatch.setattr(set_join, "BLOCK_ITEMS", 16)
    monkeypatch.setattr(paragraph_dedup, "CROWDED_BAND", 16)
    copies = [
        apply_random_edits(make_text(0, 60 + seed % 37), seed % 4, seed).split()
        for seed in range(1200)
    ]
    rows = [
        (doc_id, " ".join([*tokens[:48], "\n", *tokens[48:]]))
        for doc_id, tokens in enumerate(copies)
    ]
    for input_rows in (rows[:300], rows):
        request_counts.append(0)
        docs_df = make_df(spark, input_rows).selectExpr("*", "hash(text) AS version")
        actual = paragraph_dedup._find_duplicate_groups(
            docs_df, set_join.Similarity(), 50, 0.99
        ).collect()

    pairs = combinations(enumerate(shingle_set(tokens, 5) for tokens in copies), 2)
    edges = [
        (a, b) for (a, x), (b, y) in pairs if 9 * len(x & y) >= 4 * (len(x) + len(y))
    ]
    assert {row.doc_id for row in actual} == {
        doc_id for edge in edges for doc_id in edge
    }
    assert {row.doc_id for row in actual if not row.is_first} == {
        later_id for _, later_id in edges
    }
    assert 0 < request_counts[1] < 5 * request_counts[0]


def test_line_groups_are_independent_of_position_in_batch():
    texts = [
        "\n".join(make_text((doc_id, line), 10) for line in range(12))
        for doc_id in range(3)
    ]
    batch = pa.record_batch({"doc_id": [0, 1, 2], "version": [0] * 3, "text": texts})
    group_lines = partial(paragraph_dedup._group_short_lines, 50)
    (signatures,) = paragraph_dedup._compute_signatures(
        set_join.Similarity(), BandingParams(12, 5), group_lines, [batch]
    )
    doc_ids = signatures["doc_id"].to_pylist()
    assert doc_ids.count(0) == doc_ids.count(1) == doc_ids.count(2) > 0


def test_handles_empty_input_and_rejects_zero_min_words(spark):
    assert remove_repeated_passages(make_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="a word at least"):
        remove_repeated_passages(make_df(spark, []), min_words=0)


def test_query_leaves_no_previously_seen_50_gram_intact(spark, corpus):
    results_by_id = {
        row[0]: row[1:]
        for row in collect_tuples(queries.repeated_passages(spark, corpus))
    }
    seen, n_docs_with_repeats = set(), 0
    for doc_id, text in sorted(
        support.read_table_rows(corpus, "documents", "doc_id", "text")
    ):
        tokens, (_, n_bytes, removed_spans, deduped_text) = whitespace_tokenize(
            text
        ), results_by_id.pop(doc_id)
        ngram_hashes = (
            set(map(hash, shingle_set(tokens, 50))) if len(tokens) >= 50 else set()
        )
        boundaries = [
            0,
            *(offset for span in removed_spans for offset in span.values()),
            None,
        ]
        segments = [
            text.encode()[a:b].decode()
            for a, b in zip(boundaries[::2], boundaries[1::2])
        ]
        assert "".join(segments) == deduped_text and n_bytes == len(
            text.encode()
        ) - len(deduped_text.encode())
        if ngram_hashes & seen:
            n_docs_with_repeats += 1
            for segment in segments:
                assert seen.isdisjoint(
                    map(hash, shingle_set(whitespace_tokenize(segment), 50))
                )
        seen |= ngram_hashes
    assert n_docs_with_repeats and not results_by_id
