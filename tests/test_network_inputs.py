"""Tests for neural network training inputs and their per-task memory usage."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from sonolake.functions.udfs import stacked_udf
from sonolake.operators.segments import split_blocks
from tests import odd_tables
from tests.odd_tables import make_stored_file
from tests.support import configured, collect_tuples, make_tone, make_wav, write_tables


def test_clip_batches_are_small_unless_session_overrides_limit(spark, default_batches):
    clip_expr = "struct(1 AS sample_rate, 1 AS channels, 8 AS bits, binary(repeat(id, 40000)) AS pcm)"
    clips_df = spark.range(100, 300, numPartitions=1).selectExpr(
        f"{clip_expr} AS audio"
    )

    def get_max_batch_bytes() -> int:
        size_udf = stacked_udf(
            lambda batch: {"n": batch["pcm"].nbytes}, "n long", rows_per_result=200
        )
        return max(collect_tuples(clips_df.select(size_udf("audio")["n"])))[0]

    assert get_max_batch_bytes() < 5 << 20
    with configured(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(32 << 20)}
    ):
        assert get_max_batch_bytes() == 200 * 120_000
