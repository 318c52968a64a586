"""Queries over the results table, where repeated runs leave duplicate rows for the same window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sonolake.functions.numbers import is_finite
from sonolake.operators.ordered import (
    get_bucket_start,
    merge_intervals,
    with_earliest_open_start,
)
from sonolake.operators.scale import (
    SizedDataFrame,
    broadcast_if_small,
    skew_safe_join,
    materialize_with_size,
)

DETECTION_KEY = ("iteration_id", "file_name", "offset_secs", "label_id")

_WINDOW_BOUNDS = ("offset_secs AS start", "offset_secs + duration AS end")
# Windows longer than this many clip lengths are rare. They are joined separately so that a single
# outlier cannot widen the time buckets used to sort all the others.
LONG_WINDOW_MULTIPLIER = 16


def is_valid_output() -> Column:
    """Return a predicate for ``model_outputs`` rows with no NaN, infinite or null numbers."""
    all_finite = (
        is_finite("offset_secs") & is_finite("duration") & is_finite("probability")
    )
    return all_finite.eqNullSafe(True)


def deduplicate_detections(outputs: DataFrame) -> DataFrame:
    """Return one row per window and label with max duration, max probability and ``n_copies``."""
    return (
        outputs.filter(is_valid_output())
        .groupBy(*DETECTION_KEY)
        .agg(
            F.expr("max(duration) AS duration"),
            F.expr("max(probability) AS probability"),
            F.expr("count(*) AS n_copies"),
        )
        .select(*outputs.columns, "n_copies")
    )


def count_published_rows(published: DataFrame) -> SizedDataFrame:
    """Count the occurrences of each distinct row that a job publishes, as ``n_new``."""
    return materialize_with_size(
        published.groupBy(published.columns).agg(F.count("*").alias("n_new"))
    )


def flag_new_rows(outputs: DataFrame, counts: SizedDataFrame) -> DataFrame:
    """Add ``is_new``, true for as many copies of each row as ``count_published_rows`` counted."""
    unmatched = outputs.join(counts.for_join, outputs.columns, "left_anti")
    matched = (
        outputs.join(counts.for_join, outputs.columns)
        .groupBy(*outputs.columns, "n_new")
        .count()
        .withColumn("copy", F.expr("explode(sequence(1, count))"))
        .selectExpr(*outputs.columns, "copy <= n_new AS is_new")
    )
    return unmatched.withColumn("is_new", F.lit(False)).union(matched)


def sweep_thresholds(detections: DataFrame, threshold_pcts: Sequence[int]) -> DataFrame:
    """Count the detections and recordings that meet each threshold, per iteration and label.

    Thresholds are unpivoted only at the end, so the row count never grows between shuffles.
    """
    count_exprs = [
        F.expr(f"count_if(probability >= {pct / 100}D) AS n_{pct}")
        for pct in threshold_pcts
    ]
    threshold_structs = [
        F.expr(
            f"({pct} AS threshold_pct, sum(n_{pct}) AS n_detections,"
            f" count_if(n_{pct} > 0) AS n_recordings)"
        )
        for pct in threshold_pcts
    ]
    return (
        detections.groupBy("iteration_id", "label_id", "file_name")
        .agg(*count_exprs)
        .groupBy("iteration_id", "label_id")
        .agg(F.array(threshold_structs).alias("steps"))
        .selectExpr("iteration_id", "label_id", "inline(steps)")
    )


def merge_events(detections: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping windows with the same label into events."""
    keys = ["iteration_id", "file_name", "label_id"]
    windows = detections.selectExpr(
        *keys, *_WINDOW_BOUNDS, "1L AS n", "probability AS peak"
    )
    return merge_intervals(windows, keys).selectExpr(
        *keys,
        "start AS start_secs",
        "end AS end_secs",
        "n AS n_windows",
        "peak AS peak_probability",
    )


def aggregate_by_station(
    detections: DataFrame, iterations: DataFrame, station_files: DataFrame
) -> DataFrame:
    """Aggregate detections by iteration, label and station, within each iteration's project.

    ``station_files`` has one row per station and file name. Detections are pre-aggregated per
    recording, so even a long recording contributes one row per iteration and label to the join.
    """
    return (
        detections.groupBy("iteration_id", "file_name", "label_id")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("sum(duration) AS secs"),
            F.expr("sum(probability) AS probability"),
        )
        .join(iterations.select("iteration_id", "project_id"), "iteration_id")
        .join(station_files, ["project_id", "file_name"])
        .groupBy("iteration_id", "station_id", "label_id")
        .agg(
            F.expr("sum(n) AS n_detections"),
            F.expr("count(*) AS n_recordings"),
            F.expr("sum(secs) AS detected_secs"),
            F.expr("sum(probability) / sum(n) AS mean_probability"),
        )
    )


def filter_unlabeled_detections(
    outputs: DataFrame, labeled_clips: DataFrame, clip_secs: float
) -> DataFrame:
    """Return distinct detections that overlap no labeled clip. A shared endpoint is not overlap."""
    clips = (
        labeled_clips.filter(is_finite("offset_secs"))
        .filter("file_name IS NOT NULL")
        .withColumn("duration", F.lit(float(clip_secs)))
        .selectExpr("file_name", *_WINDOW_BOUNDS)
    )
    long_window_secs = LONG_WINDOW_MULTIPLIER * clip_secs
    detections = deduplicate_detections(outputs)
    # A long window cannot fit between clips in the same bucket, so their overall bounds suffice.
    clip_bounds = clips.groupBy(
        F.col("file_name").alias("name"), get_bucket_start("start", long_window_secs)
    ).agg(F.min("start").alias("start"), F.max("end").alias("end"))
    overlap_condition = (
        "file_name = name AND start < offset_secs + duration AND offset_secs < end"
    )
    probes = detections.withColumn("time", F.col("offset_secs"))
    long_detections = deduplicate_detections(
        outputs.filter(F.col("duration") > long_window_secs)
    )
    labeled_keys = long_detections.join(
        clip_bounds, F.expr(overlap_condition), "left_semi"
    ).select(*DETECTION_KEY)
    return (
        with_earliest_open_start(
            probes, clips, ["file_name"], long_window_secs + clip_secs
        )
        .filter("opens IS NULL OR opens >= offset_secs + duration")
        .join(broadcast_if_small(labeled_keys), list(DETECTION_KEY), "left_anti")
        .select(detections.columns)
    )


def get_top_detections(detections: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` detections per iteration and label, with their ``review_rank``.

    Spark applies the limit within each task before the shuffle, so large labels do not cause skew.
    """
    rank_window = Window.partitionBy("iteration_id", "label_id").orderBy(
        F.desc("probability"), "file_name", "offset_secs"
    )
    ranked = detections.withColumn("review_rank", F.row_number().over(rank_window))
    return ranked.filter(F.col("review_rank") <= limit)


def compute_clip_recall(
    class_clips: DataFrame,
    labeled_files: SizedDataFrame,
    outputs: DataFrame,
    clip_secs: float,
) -> DataFrame:
    """Count clips per class whose midpoint is in a window of that class, another class or none.

    ``class_clips`` is unique on iteration, class, file name and offset. Outputs for recordings
    not in ``labeled_files`` are filtered out before the sort.
    """
    recording_key = ["iteration_id", "file_name"]
    probes = class_clips.withColumn("time", F.col("offset_secs") + clip_secs / 2)
    long_window_secs = LONG_WINDOW_MULTIPLIER * clip_secs
    windows = outputs.filter(is_valid_output()).selectExpr(
        *recording_key,
        "label_id AS class_id",
        "offset_secs",
        "duration",
        *_WINDOW_BOUNDS,
    )
    is_long = F.col("duration") > long_window_secs
    short_windows = skew_safe_join(
        windows.filter(~is_long), labeled_files, ["file_name"], "left_semi"
    )
    # Replace each long window with a short slice at every clip midpoint it contains.
    window_slices = (
        windows.filter(is_long)
        .join(probes.select(*recording_key, "time"), recording_key)
        .filter("start <= time AND time < end")
        .selectExpr(
            *recording_key, "class_id", "time AS start", "least(end, time + 1) AS end"
        )
    )
    intervals = short_windows.select(window_slices.columns).union(window_slices)
    return (
        with_earliest_open_start(
            probes, intervals, recording_key, long_window_secs, ["class_id"]
        )
        .groupBy("iteration_id", "class_id")
        .agg(
            F.expr("count(*) AS n_clips"),
            F.expr("count_if(own_opens <= time) AS n_found"),
            F.expr("count_if(opens <= time) AS n_covered"),
        )
        .selectExpr(
            "* EXCEPT (n_covered)",
            "n_covered - n_found AS n_confused",
            "n_clips - n_covered AS n_missed",
            "n_found / n_clips AS recall",
        )
    )


def compare_runs(pairs: DataFrame, outputs: DataFrame) -> DataFrame:
    """Count shared, gained and lost detections per label from ``previous_id`` to ``iteration_id``.

    Each row is joined to the pairs it belongs to, so a single aggregation replaces a self-join.
    """
    pair_sides = pairs.selectExpr(
        "*", "explode(array(iteration_id, previous_id)) AS side"
    )
    valid_outputs = outputs.filter(is_valid_output()).withColumnRenamed(
        "iteration_id", "side"
    )
    return (
        skew_safe_join(valid_outputs, materialize_with_size(pair_sides), ["side"])
        .groupBy(*pairs.columns, "label_id", "file_name", "offset_secs")
        .agg(
            F.expr("any(side = iteration_id) AS new"),
            F.expr("any(side = previous_id) AS old"),
        )
        .groupBy(*pairs.columns, "label_id")
        .agg(
            F.expr("count_if(new AND old) AS n_both"),
            F.expr("count_if(NOT old) AS n_gained"),
            F.expr("count_if(NOT new) AS n_lost"),
            F.expr("count_if(new AND old) / count(*) AS agreement"),
        )
    )


def build_score_documents(detections: DataFrame) -> DataFrame:
    """Build one JSON score document per iteration and recording.

    Blocks are sorted and serialized per time bucket, in parallel across the cluster, so the
    final task for a long recording only concatenates the JSON fragments.
    """
    recording_key = ["iteration_id", "file_name"]
    entries_sql = "sort_array(collect_list((offset_secs AS offset, (label_id, probability) AS score)))"
    block_starts_sql = """filter(sequence(0, size(entries) - 1),
        ix -> ix = 0 OR entries[ix].offset != entries[ix - 1].offset)"""
    blocks_sql = """zip_with(starts, slice(starts, 2, size(starts)), (start, next) -> (
        entries[start].offset AS offset,
        slice(entries, start + 1, coalesce(next, size(entries)) - start).score AS scores))"""
    fragments_sql = (
        "sort_array(collect_list((stretch, btrim(to_json(blocks), '[]') AS text))).text"
    )
    return (
        detections.groupBy(
            *recording_key, get_bucket_start("offset_secs").alias("stretch")
        )
        .agg(F.expr(entries_sql).alias("entries"))
        .withColumn("starts", F.expr(block_starts_sql))
        .withColumn("blocks", F.expr(blocks_sql))
        .groupBy(*recording_key)
        .agg(
            F.expr(
                f"concat('[', array_join({fragments_sql}, ','), ']') AS results_json"
            ),
            F.expr("sum(size(blocks)) AS n_blocks"),
            F.expr("sum(size(entries)) AS n_scores"),
            F.expr("min(entries[0].offset) AS first_offset"),
            F.expr("max(element_at(entries, -1).offset) AS last_offset"),
        )
    )
