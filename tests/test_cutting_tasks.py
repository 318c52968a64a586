"""Large clip extractions are spread across many tasks to limit the audio each task sorts."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from sonolake.operators import segments
from tests.odd_tables import LONG_RECORDING
from tests.support import collect_tuples


@pytest.fixture(autouse=True)
def one_shuffle_partition(spark):
    original = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original)


def test_large_extraction_uses_more_tasks_than_shuffle_partitions_setting(
    spark, lake, capsys
):
    offsets_df = spark.range(40_000).selectExpr(
        f"'/sea/{LONG_RECORDING}' AS source_path", "id / 4000 AS offset_secs"
    )
    clips_df = segments.extract_audio_clips(offsets_df, lake.store, 4.0)
    clips_df.explain("formatted")
    partition_counts = Counter(
        collect_tuples(clips_df.select("n_frames", F.spark_partition_id()))
    )
    assert {n_frames for n_frames, _ in partition_counts} == {2000}
    assert (
        partition_counts.total() == 40_000 and max(partition_counts.values()) < 10_000
    )
    assert len(re.findall(r"Exchange\nInput .*audio#", capsys.readouterr().out)) == 1
