"""Test that each pipeline stage removes exactly the documents it targets."""

from __future__ import annotations

from collections import Counter
from itertools import accumulate

import pytest

import corpus_pipeline
from sonolake.llm.token_store import read_token_store
from tests.llm.support import (
    apply_random_edits,
    make_df,
    make_text,
    with_clashing_columns,
)
from tests.support import configured, collect_tuples

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
BENCHMARK_TEXT = make_text("item", 30)
# This insult is made up for the test.
TOXIC_DOCS = [
    (n, f"{make_text(n, 20)} you gormwit {make_text(-n, 20)}", "a")
    for n in range(100, 150)
]
CLEAN_DOCS = [(n, make_text(n, 80), "a" if n % 4 else "b") for n in range(100)]
DUPLICATE_DOCS = [
    (200, CLEAN_DOCS[0][1], "a"),
    (201, apply_random_edits(CLEAN_DOCS[1][1], 1, 0), "b"),
    CLEAN_DOCS[2],
]
CONTAMINATED_DOCS = [
    (300, f"{make_text(300, 40)} {BENCHMARK_TEXT} {make_text(301, 40)}", "a")
]
EDGE_CASE_DOCS = [
    (400, None, None),
    (401, "", "a"),
    (None, make_text(402, 80), None),
    (403, "long " * 9000, "a"),
]


def write_corpus(spark, corpus_dir, documents, labels, benchmark_items) -> str:
    with_clashing_columns(make_df(spark, documents, DOCUMENTS_SCHEMA)).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    make_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    make_df(spark, benchmark_items, "item_id long, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


@pytest.fixture
def written(monkeypatch) -> list:
    """Capture the DataFrame written by each pipeline stage."""
    stage_outputs = []
    original_stage = corpus_pipeline.stage

    def spy_stage(df):
        stage_outputs.append(original_stage(df))
        return stage_outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "stage", spy_stage)
    return stage_outputs


def test_each_stage_writes_expected_rows(spark, tmp_path, written):
    labels = [(n, int(n >= 100)) for n in range(150) if n % 5]
    rows = CLEAN_DOCS + TOXIC_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS + EDGE_CASE_DOCS
    corpus_dir = write_corpus(spark, tmp_path, rows, labels, [(1, BENCHMARK_TEXT)])
    with configured(spark, {"spark.sonolake.token_store": f"{tmp_path}/tokens"}):
        result = sorted(
            collect_tuples(corpus_pipeline.run(spark, corpus_dir)),
            key=lambda row: row[1],
        )

    input_dtypes = spark.read.parquet(f"{corpus_dir}/documents.parquet").dtypes
    assert [df.dtypes for df in written[:4]] == [input_dtypes] * 4
    stage_counts = [
        Counter(row[:3] for row in collect_tuples(df)) for df in written[:4]
    ]
    assert stage_counts[0] == Counter(
        CLEAN_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS + EDGE_CASE_DOCS
    )
    assert stage_counts[1] == Counter(CLEAN_DOCS + CONTAMINATED_DOCS + EDGE_CASE_DOCS)
    assert stage_counts[2] == Counter(CLEAN_DOCS + EDGE_CASE_DOCS)
    assert stage_counts[3].keys() < stage_counts[2].keys()
    assert {(row[2], copies) for row, copies in stage_counts[3].items()} == {
        ("a", 1),
        ("b", 3),
        (None, 3),
    }
    assert Counter(row[0] for row in result) == Counter(
        row[0] for row in stage_counts[3].elements()
    )
    assert [row[1] for row in result] == [0, *accumulate(row[2] for row in result[:-1])]
    assert read_token_store(spark, f"{tmp_path}/tokens").count() == len(result)


def test_empty_tables_pass_through_all_stages(spark, tmp_path, written):
    corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], []))
    assert [df.count() for df in written] == [0] * 5
