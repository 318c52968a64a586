"""Streaming jobs produce the same tables regardless of batching, input order or interruptions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.streaming import DataStreamWriter

from sonolake import Lake, plans, streaming
from sonolake.plain_sql import load_statements
from tests import odd_tables
from tests.support import (
    add_rows,
    assert_same_rows,
    run_sql,
    crash_before_commit,
    write_tables,
)

STREAMED_TABLES = {
    "stream_detection_totals": "model_outputs",
    "stream_evaluation_reports": "stored_files",
    "stream_extract_clips": "labeled_clips",
    "stream_labeling_activity": "labeled_clips",
    "stream_publish_scores": "stored_files",
    "stream_score_recordings": "stored_files",
}


def fail_after_writing(monkeypatch) -> None:
    """Make a stream fail after writing its first micro-batch, so that the batch is replayed."""
    foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, process_batch):
        def process_and_fail(*batch_args):
            process_batch(*batch_args)
            raise OSError("made up for the test")

        return foreach_batch(writer, process_and_fail)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)


@pytest.mark.parametrize("job", ["stream_publish_scores", "stream_evaluation_reports"])
def test_redelivered_files_are_deduplicated(spark, made_up, tmp_path, job):
    tables = odd_tables.build_input_tables()
    lake = Lake(spark, write_tables(tmp_path, tables))
    getattr(streaming, job)(spark, lake)
    add_rows(tmp_path, "stored_files", 2 * tables["stored_files"])
    assert_same_rows(getattr(streaming, job)(spark, lake), run_sql(made_up, job))


def test_detection_totals_include_only_committed_appends(spark, lake):
    def count_streamed_rows() -> int:
        return sum(
            row.n_rows
            for row in streaming.stream_detection_totals(spark, lake).collect()
        )

    before = count_streamed_rows()
    with crash_before_commit("model_outputs"):
        plans.append_model_outputs(spark, lake)
    assert count_streamed_rows() == before
    n_appended = plans.append_model_outputs(spark, lake).filter("is_new").count()
    assert count_streamed_rows() == before + n_appended > before
