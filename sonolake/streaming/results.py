"""Streaming aggregation over the ``model_outputs`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sonolake.lake import LakeSource, Lake
from sonolake.operators.detections import DETECTION_KEY, is_valid_output
from sonolake.streaming.runner import deduplicate_stream, upsert_streaming_totals


def stream_detection_totals(spark: SparkSession, data: LakeSource = None) -> DataFrame:
    """Maintain running totals of ``model_outputs`` per iteration and label.

    In ``detection_totals``, ``n_rows`` counts all valid rows and ``n_detections`` counts distinct
    detection windows, regardless of how late duplicates arrive.
    """
    lake = Lake.of(spark, data)
    key_cols = ["iteration_id", "label_id"]
    outputs_df = lake.stream("model_outputs").filter(is_valid_output())
    # Union in one null-probability row per distinct window, so one aggregation gives both counts.
    totals_df = (
        outputs_df.unionByName(
            deduplicate_stream(outputs_df.select(*DETECTION_KEY)),
            allowMissingColumns=True,
        )
        .groupBy(key_cols)
        .agg(
            F.expr("count(probability) AS n_rows"),
            F.expr("count_if(probability IS NULL) AS n_detections"),
            F.expr("max(probability) AS max_probability"),
        )
    )
    return upsert_streaming_totals(lake, "detection_totals", totals_df, key_cols)
