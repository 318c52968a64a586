"""Training set audio is written without being shuffled."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest
from sonolake.cli import JOBS
from sonolake.sinks.tables import Table
from tests.support import configured, output_folder

# The threshold is below the size of the synthetic training examples, even without their audio.
LOW_BROADCAST_THRESHOLD_CONF = {
    "spark.sonolake.broadcast_bytes": "2000",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.mark.parametrize(
    "job",
    [
        "drain_iteration_queue",
    ],
)
def test_extracted_clips_are_written_without_a_shuffle(
    spark, lake, capsys, monkeypatch, job
):
    original_write, written_dfs = Table._write, []

    def capture_audio_write(table, area, df, *args):
        if "audio" in df.columns:
            written_dfs.append(df)
        return original_write(table, area, df, *args)

    monkeypatch.setattr(Table, "_write", capture_audio_write)
    with configured(spark, LOW_BROADCAST_THRESHOLD_CONF):
        JOBS[job](spark, lake)
        (examples_df,) = written_dfs
        examples_df.explain("formatted")
    assert not re.search(r"Exchange\nInput .*audio#", capsys.readouterr().out)
    files = output_folder(lake).glob("tables/training_*/**/class_id=*/*.parquet")
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression for file in files
    } == {"ZSTD"}
