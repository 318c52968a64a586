"""Test language identification by known words, with character n-gram backoff for unseen words."""

from __future__ import annotations

import math

import pytest

from sonolake.llm import queries
from sonolake.llm.language_id import identify_languages, train_language_model
from tests.llm.support import make_df, make_text, read_table_rows, with_clashing_columns
from tests.support import assert_same_rows, collect_tuples

LABELLED_SCHEMA = "text string, lang string"
EXAMPLES = [
    ("the walking and the talking of the die", "en"),
    ("die Wanderung und die Zeitung, die der Übung", "de"),
    ("nothing is learned from this", None),
    (None, "fr"),
    ("1234 !", "es"),
]


def test_backs_off_to_ngrams_and_labels_letterless_text_undetermined(spark):
    expected = {
        "THE": "en",
        "und": "de",
        "stalkings": "en",
        "Bewanderungen": "de",
        "qüq": "de",
        "qkq": "en",
        "語": "de",
        "und " * 50_000 + "the " * 60_000: "en",
        "12 + 3 ́": "und",
        "": "und",
        None: "und",
    }
    model = train_language_model(
        with_clashing_columns(make_df(spark, EXAMPLES, LABELLED_SCHEMA))
    )
    docs_df = with_clashing_columns(
        make_df(spark, [(None, text) for text in [*expected, "die", "die"]])
    )
    predictions = collect_tuples(
        identify_languages(docs_df, model).select("text", "lang_pred", "score")
    )
    assert {text: lang for text, lang, _ in predictions} == expected | {"die": "de"}
    scores = {text: score for text, _, score in predictions}
    assert (
        len(predictions) == len(expected) + 2
        and scores[None] == 0
        and scores["語"] == 0.5
    )
    assert scores["die"] == pytest.approx(
        1 / (1 + math.exp(math.log(1 / 8) - math.log(3 / 8)))
    )


def test_model_respects_max_entries(spark):
    train_df = make_df(
        spark, [(make_text(n, 2000), f"lang {n}") for n in range(3)], LABELLED_SCHEMA
    )
    assert 0 < train_language_model(train_df, max_entries=900).count() <= 900


def test_prunes_only_excess_entries_rarest_first(spark):
    train_df = make_df(
        spark, [(make_text(n, 300), f"lang {n}") for n in range(3)], LABELLED_SCHEMA
    )
    full_model = {
        row[:3]: row[3] for row in collect_tuples(train_language_model(train_df))
    }
    for max_entries in (len(full_model), len(full_model) - 7, 900):
        retained = [
            row[:3]
            for row in collect_tuples(
                train_language_model(train_df, max_entries=max_entries)
            )
        ]
        pruned_values = [full_model[entry] for entry in full_model.keys() - retained]
        assert len(retained) == max_entries and min(
            map(full_model.get, retained)
        ) >= max(pruned_values, default=0)


def test_handles_empty_inputs(spark):
    model = train_language_model(make_df(spark, [], LABELLED_SCHEMA))
    assert_same_rows(
        identify_languages(make_df(spark, [(1, "a")]), model), [(1, "a", "und", 0.0)]
    )
    assert identify_languages(make_df(spark, []), model).collect() == []


def test_query_is_accurate_on_held_out_documents(spark, corpus):
    labels = dict(read_table_rows(corpus, "documents", "doc_id", "lang"))
    predictions = collect_tuples(queries.document_languages(spark, corpus))
    is_correct = [
        labels[doc_id] == lang for doc_id, held_out, lang, _ in predictions if held_out
    ]
    assert len(predictions) == len(labels) and all(
        0 <= row[-1] <= 1 for row in predictions
    )
    assert sum(is_correct) >= 0.98 * len(is_correct) > 0.2 * len(labels)
