"""Streaming jobs that process labeled clips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sonolake.lake import LakeSource, Lake
from sonolake.operators.scale import skew_safe_join, materialize_with_size
from sonolake.plans import extraction, inputs
from sonolake.runtime import run_concurrently
from sonolake.sinks.tables import MicroBatch
from sonolake.streaming.runner import (
    deduplicate_stream,
    upsert_streaming_totals,
    run_stream,
)


def stream_extract_clips(spark: SparkSession, data: LakeSource = None) -> DataFrame:
    """Extract clip files incrementally as labels arrive.

    Writes the same files as ``extract_project_clips``, each when its first label arrives. Failed
    extractions are recorded in ``clip_failures``. Returns the ``clip_files`` table.
    """
    lake = Lake.of(spark, data)

    def extract_batch(clips_df: DataFrame, batch: MicroBatch) -> None:
        manifest = extraction.build_clip_manifest(lake, clips_df, inputs.chains(lake))
        extracted_clips = extraction.write_clips(
            lake, manifest, present=lake.read("clip_files")
        )
        failures_df = extraction.with_extraction_status(
            manifest, extracted_clips
        ).filter("status != 'ok'")
        run_concurrently(
            spark,
            lambda: extraction.register_clip_files(lake, extracted_clips),
            lambda: lake.table("clip_failures").append(failures_df, batch),
        )

    run_stream(
        lake, "extract_clips", lake.stream("labeled_clips").drop("notes"), extract_batch
    )
    return lake.read("clip_files")


def stream_labeling_activity(spark: SparkSession, data: LakeSource = None) -> DataFrame:
    """Maintain running counts of labeled clips per project, label and day in ``labeling_activity``.

    Exact duplicates are counted once, and late-arriving rows count toward their event date.
    """
    lake = Lake.of(spark, data)
    key_cols = ["project_id", "label_id", "labeled_on"]
    project_lookup = materialize_with_size(
        inputs.chains(lake).select("file_name", "project_id").distinct()
    )
    clips_df = (
        lake.stream("labeled_clips").filter(
            "modified IS NOT NULL AND label_id IS NOT NULL"
        )
        # Notes can be long, so hash them to keep the deduplication state small.
        .withColumn("notes", F.expr("unhex(sha2(notes, 256))"))
    )
    counts_df = (
        skew_safe_join(deduplicate_stream(clips_df), project_lookup, ["file_name"])
        .withColumn("labeled_on", F.expr("date(modified)"))
        .groupBy(key_cols)
        .agg(F.expr("count(*) AS n_clips"), F.expr("count_if(certain) AS n_certain"))
    )
    return upsert_streaming_totals(lake, "labeling_activity", counts_df, key_cols)
