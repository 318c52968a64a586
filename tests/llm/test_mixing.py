"""Test that the mix is a prefix of a weighted fair queue and approximates each source's target."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from sonolake.llm import queries
from sonolake.llm.mixing import mix_sources, apply_mix
from tests.llm import support
from tests.llm.support import make_df, make_text, with_clashing_columns
from tests.support import assert_same_rows, configured, collect_tuples

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


def compute_capped_targets(source_sizes: dict, weights: dict, budget: float) -> dict:
    """Allocate the budget by weight, iteratively redistributing any excess over 3x a source's size."""
    capped = {}
    while True:
        uncapped = [source for source in source_sizes if source not in capped]
        words_per_weight = (budget - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        newly_capped = {
            s: 3 * source_sizes[s]
            for s in uncapped
            if words_per_weight * weights[s] > 3 * source_sizes[s]
        }
        if not newly_capped:
            return capped | {
                source: words_per_weight * weights[source] for source in uncapped
            }
        capped |= newly_capped


def assert_near_targets(rows, actual) -> None:
    """Assert that each source's sampled word count is close to its target.

    ``actual`` holds (id, size, source size, target, words sampled) for each row in ``rows``.
    """
    source_sizes = Counter()
    sampled_words = Counter()
    source_by_id = {doc_id: source for doc_id, _, source in rows}
    for _, text, source in rows:
        source_sizes[source] += len(support.whitespace_tokenize(text))
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    targets = compute_capped_targets(
        source_sizes,
        {s: n % 3 + 1 for n, s in enumerate(sorted_sources)},
        source_sizes.total(),
    )
    expected = [
        (
            doc_id,
            len(support.whitespace_tokenize(t)),
            source_sizes[s],
            float(targets[s]),
        )
        for doc_id, t, s in rows
    ]
    assert_same_rows([row[:4] for row in actual], expected, 1e-6)
    for doc_id, size, _, _, n_words, *_ in actual:
        assert n_words in (0, size, 2 * size, 3 * size)
        sampled_words[source_by_id[doc_id]] += n_words
    max_doc_size = max(row[1] for row in actual)
    assert (
        source_sizes.total() - max_doc_size
        < sampled_words.total()
        <= source_sizes.total()
    )
    assert all(
        abs(sampled_words[source] - target) <= max_doc_size
        for source, target in targets.items()
    )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(0)
    sources = rng.choices(
        ["hot", "b", "B", "é", "tiny", None], [60, 14, 10, 4, 1, 11], k=600
    )
    docs = [
        (n, make_text(n, rng.randrange(40)), source) for n, source in enumerate(sources)
    ]
    return [
        *docs,
        *docs[:9],
        (700, None, "silent"),
        (701, " \n", "b"),
        (None, "a\xa0b c", "b"),
    ]


def test_sources_reach_targets_regardless_of_partitioning(spark, rows):
    docs_df = with_clashing_columns(make_df(spark, rows, DOCUMENTS_SCHEMA))
    columns = ["size", "source_size", "target"]
    mix = mix_sources(docs_df, queries.cycling_weights())
    actual = collect_tuples(mix.documents.select("doc_id", *columns, "taken", "copies"))
    assert_near_targets(rows, actual)
    with configured(spark, support.NO_BROADCAST_CONF | support.NO_COALESCE_CONF):
        reversed_input_mix = mix_sources(
            make_df(spark, rows[::-1], DOCUMENTS_SCHEMA), queries.cycling_weights()
        )
        assert_same_rows(reversed_input_mix.documents, mix.documents)
        sampled_df = apply_mix(docs_df, mix)
        assert sampled_df.columns == docs_df.columns
        assert_same_rows(
            sampled_df.select("doc_id"), [r[:1] for r in actual for _ in range(r[-1])]
        )


def test_schedule_is_ordered_by_virtual_finish_time(spark, rows):
    weights = {"hot": 1, "b": 2.5, None: 2.5, "B": 0}
    mix = mix_sources(
        make_df(spark, rows, DOCUMENTS_SCHEMA), weights, budget_share=0.5, max_epochs=2
    )
    scheduled_words = Counter()
    epochs = defaultdict(list)
    sort_keys = []
    for start, _, source, epoch, size, finish_time in sorted(
        collect_tuples(mix.schedule)
    ):
        assert start == scheduled_words.total()
        scheduled_words[source] += size
        assert finish_time == pytest.approx(scheduled_words[source] / weights[source])
        epochs[source].append(epoch)
        sort_keys.append((finish_time, source is None, source))
    assert sort_keys == sorted(sort_keys) and scheduled_words.keys() == {
        "hot",
        "b",
        None,
    }
    assert all(
        source_epochs == sorted(source_epochs) for source_epochs in epochs.values()
    ) and set(epochs["b"]) == {0, 1}


def test_single_long_document_is_sampled_once(spark):
    mix = mix_sources(
        make_df(spark, [(1, "word " * 200_000, "a")], DOCUMENTS_SCHEMA), {"a": 7}
    )
    assert collect_tuples(mix.documents.select("size", "taken")) == [(200_000, 200_000)]


def test_empty_input_returns_empty_mix(spark):
    docs_df = make_df(spark, [], DOCUMENTS_SCHEMA)
    mix = mix_sources(docs_df, {})
    assert (
        mix.documents.collect()
        == mix.schedule.collect()
        == apply_mix(docs_df, mix).collect()
        == []
    )


def test_query_approximates_source_targets(spark, corpus):
    rows = support.read_table_rows(corpus, "documents", "doc_id", "text", "source")
    assert_near_targets(rows, collect_tuples(queries.source_mix(spark, corpus)))
