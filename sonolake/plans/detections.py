"""Jobs that clean and analyse the ``model_outputs`` table.

A detection is unique by iteration, window and label, even if runs have appended it several times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sonolake.functions import times
from sonolake.functions.numbers import (
    approx_count_distinct,
    approx_quantiles,
    is_finite,
)
from sonolake.lake import LakeSource, Lake
from sonolake.operators import catalog, detections, training_sets
from sonolake.operators.detections import deduplicate_detections, is_valid_output
from sonolake.operators.iterations import RUN
from sonolake.operators.ordered import with_sequence_columns
from sonolake.operators.scale import skew_safe_join, materialize, materialize_with_size
from sonolake.plans import inputs
from sonolake.runtime import run_concurrently

SWEEP_PERCENTS = range(50, 100, 5)
PROBABILITY_PERCENTILES = [10, 50, 90, 99]


def dedupe_model_outputs(spark: SparkSession, data: LakeSource = None) -> DataFrame:
    """Deduplicate ``model_outputs`` after repeated appends, keeping one row per window and label.

    Rows with NaN or infinite values are first appended to ``quarantined_outputs``. Returns the
    deduplicated rows, each with its original number of copies.
    """
    lake = Lake.of(spark, data)
    quarantine, deduplicated = lake.table("quarantined_outputs"), None

    def deduplicate_and_quarantine(outputs: DataFrame) -> DataFrame:
        nonlocal deduplicated
        deduplicated, _ = run_concurrently(
            spark,
            lambda: materialize(deduplicate_detections(outputs)),
            lambda: quarantine.append_missing(
                outputs.filter(~is_valid_output()), outputs.columns
            ),
        )
        return deduplicated

    lake.table("model_outputs").rewrite(deduplicate_and_quarantine)
    return deduplicated


def threshold_sweep(spark: SparkSession, data: LakeSource = None) -> DataFrame:
    """Count detections and recordings per label at increasing probability thresholds up to 95%."""
    return detections.sweep_thresholds(
        _read_detections(Lake.of(spark, data)), SWEEP_PERCENTS
    )


def detection_events(spark: SparkSession, data: LakeSource = None) -> DataFrame:
    """Merge each label's adjacent or overlapping detections into events with a start and end."""
    return detections.merge_events(_read_detections(Lake.of(spark, data)))


def detections_by_station(spark: SparkSession, data: LakeSource = None) -> DataFrame:
    """Aggregate detections by iteration, station and label.

    A detection counts once at each station of the iteration's project that has its recording.
    """
    lake = Lake.of(spark, data)
    totals = detections.aggregate_by_station(
        _read_detections(lake),
        inputs.get_all_iterations(lake),
        inputs.chains(lake).select("project_id", "file_name", "station_id").distinct(),
    )
    totals_with_names = catalog.lookup_name(
        totals, lake.read("sound_labels"), "label_id", "label_name"
    )
    return totals_with_names.select(
        *totals.columns[:3], "label_name", *totals.columns[3:]
    )


def daily_detection_activity(spark: SparkSession, data: LakeSource = None) -> DataFrame:
    """Aggregate detections by iteration, label and UTC day.

    Start times are parsed from file names. Names without one are written to ``undated_recordings``.
    """
    lake = Lake.of(spark, data)
    file_names = lake.read("model_outputs").select("file_name").distinct()
    start_times = materialize_with_size(
        file_names.withColumn("start", times.recording_start("file_name"))
    )
    lake.table("undated_recordings").overwrite(start_times.rows.filter("start IS NULL"))
    return (
        skew_safe_join(_read_detections(lake), start_times, ["file_name"])
        .withColumn("heard_on", times.date_at(F.expr("start + offset_secs")))
        .filter("heard_on IS NOT NULL")
        .groupBy("iteration_id", "label_id", "heard_on")
        .agg(
            F.expr("count(*) AS n_detections"),
            F.expr("count(DISTINCT file_name) AS n_recordings"),
        )
    )


def top_detections_for_review(
    spark: SparkSession, data: LakeSource = None, *, per_label: int = 20
) -> DataFrame:
    """Return each label's most confident detections that overlap no labelled clip, for review."""
    lake = Lake.of(spark, data)
    unlabeled_detections = detections.filter_unlabeled_detections(
        lake.read("model_outputs"), lake.read("labeled_clips"), lake.settings.clip_secs
    )
    return detections.get_top_detections(unlabeled_detections, per_label).select(
        "iteration_id",
        "label_id",
        "review_rank",
        "file_name",
        "offset_secs",
        "probability",
    )


def outputs_versus_labels(spark: SparkSession, data: LakeSource = None) -> DataFrame:
    """Compute each completed run's per-class recall on the clips marked certain."""
    lake = Lake.of(spark, data)
    clips = training_sets.get_certain_clips(lake.read("labeled_clips")).drop(
        "clip_name"
    )
    clips = clips.filter(is_finite("offset_secs"))
    classes, recordings, labeled_files = run_concurrently(
        spark,
        lambda: inputs.classes(lake, inputs.iterations(lake, RUN.done)),
        lambda: materialize_with_size(
            inputs.chains(lake).select("project_id", "file_name").distinct()
        ),
        lambda: materialize_with_size(clips.select("file_name").distinct()),
    )
    class_clips = (
        training_sets.join_clips_to_classes(classes, clips.distinct(), recordings)
        .select("iteration_id", "class_id", "file_name", "offset_secs")
        .distinct()
    )
    return detections.compute_clip_recall(
        class_clips, labeled_files, lake.read("model_outputs"), lake.settings.clip_secs
    )


def iteration_agreement(spark: SparkSession, data: LakeSource = None) -> DataFrame:
    """Compare each completed run's detections with those of its model's previous completed run."""
    lake = Lake.of(spark, data)
    completed_runs = lake.read("model_iterations").filter(F.col("status") == RUN.done)
    run_pairs = (
        with_sequence_columns(completed_runs, "model_id", "updated", "id", value="id")
        .filter("previous IS NOT NULL")
        .selectExpr("model_id", "id AS iteration_id", "previous AS previous_id")
    )
    return detections.compare_runs(run_pairs, lake.read("model_outputs"))


def approx_probability_quantiles(
    spark: SparkSession, data: LakeSource = None
) -> DataFrame:
    """Estimate probability quantiles per iteration and label to help choose thresholds."""
    quantile_levels = [percentile / 100 for percentile in PROBABILITY_PERCENTILES]
    quantiles = F.arrays_zip(
        F.lit(PROBABILITY_PERCENTILES).alias("percentile"),
        approx_quantiles("probability", quantile_levels).alias("probability"),
    )
    return (
        Lake.of(spark, data)
        .read("model_outputs")
        .filter(is_finite("probability"))
        .groupBy("iteration_id", "label_id")
        .agg(F.expr("count(*) AS n_rows"), quantiles.alias("quantiles"))
        .selectExpr("*", "inline(quantiles)")
        .select("iteration_id", "label_id", "percentile", "n_rows", "probability")
    )


def approx_label_coverage(spark: SparkSession, data: LakeSource = None) -> DataFrame:
    """Estimate distinct recordings and windows with detections per project and label, over all runs.

    Only sketches are shuffled, and the estimates are unaffected by duplicates or row order.
    """
    lake = Lake.of(spark, data)
    projects = inputs.get_all_iterations(lake).select("iteration_id", "project_id")
    outputs = lake.read("model_outputs").filter(is_valid_output())
    return (
        skew_safe_join(
            outputs,
            materialize_with_size(projects.filter("project_id IS NOT NULL")),
            ["iteration_id"],
        )
        .groupBy("project_id", "label_id")
        .agg(
            F.expr("count(*) AS n_rows"),
            approx_count_distinct("file_name").alias("approx_recordings"),
            approx_count_distinct("file_name", "offset_secs").alias("approx_windows"),
        )
    )


def _read_detections(lake: Lake) -> DataFrame:
    return deduplicate_detections(lake.read("model_outputs"))
