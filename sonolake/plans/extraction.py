"""Jobs that extract labelled clips and detected events from the recordings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sonolake.functions import audio, paths
from sonolake.functions.numbers import is_finite
from sonolake.functions.wav import encode_wav
from sonolake.lake import LakeSource, Lake
from sonolake.operators import catalog, detections
from sonolake.operators.scale import (
    broadcast_if_small,
    round_up_to_core_multiple,
    skew_safe_join,
    materialize,
    materialize_with_size,
)
from sonolake.operators.segments import extract_audio_clips, extract_audio_ranges
from sonolake.plans import inputs
from sonolake.runtime import run_concurrently
from sonolake.sinks.files import write_files

CLIPS_FOLDER = "clips"

# Unique key of an extracted clip. Multiple manifest rows can share the same key.
_CLIP_KEY = ("offset_secs", "source_path", "output_file")


def extract_project_clips(
    spark: SparkSession,
    data: LakeSource = None,
    *,
    project: str | None = None,
    clip_secs: float | None = None,
) -> DataFrame:
    """Write the labelled clips of one or all projects as WAV files, grouped by label.

    Files are written to ``clips/<project>/Samples/<label>/<recording>-<offset>.wav`` in the source
    audio format and registered in ``clip_files``. Clips that cannot be extracted are recorded in
    ``clip_failures`` without failing the job. Reruns produce the same files. Returns the
    extraction result for every manifest row.
    """
    lake = Lake.of(spark, data, clip_secs=clip_secs)
    project_recordings = inputs.chains(lake)
    projects = lake.read("projects")
    if project is not None:
        project_recordings = project_recordings.filter(F.col("project_name") == project)
        projects = projects.filter(F.col("name") == project)
    manifest = build_clip_manifest(lake, lake.read("labeled_clips"), project_recordings)
    extracted_clips = write_clips(lake, manifest)
    results = with_extraction_status(manifest, extracted_clips)
    project_ids = projects.selectExpr("id AS project_id")
    failures = results.filter("status != 'ok'")
    run_concurrently(
        spark,
        lambda: register_clip_files(lake, extracted_clips),
        lambda: lake.table("clip_failures").replace(project_ids, failures),
    )
    return results


def clip_slices(spark: SparkSession, data: LakeSource = None) -> DataFrame:
    """Extract each distinct labelled segment into ``clip_slices``, regardless of its label.

    If the recording is readable but the offset is out of range, the row is kept with nulls.
    """
    lake = Lake.of(spark, data)
    recordings = lake.read("audio_files").select(
        F.col("name").alias("file_name"),
        paths.join_path("path", "name").alias("source_path"),
    )
    recordings = materialize_with_size(
        recordings.filter("source_path IS NOT NULL").distinct()
    )
    clips = lake.read("labeled_clips").filter(is_finite("offset_secs"))
    segments = skew_safe_join(
        clips.select("file_name", "offset_secs"), recordings, ["file_name"]
    )
    segments = segments.drop("file_name").distinct()
    slices = (
        extract_audio_clips(segments, lake.store, lake.settings.clip_secs)
        .filter("status IN ('ok', 'bad_offset')")
        .withColumn("loudness", audio.compute_loudness("audio"))
        .selectExpr("source_path AS full_path", "*", "loudness.*")
    )
    return lake.table("clip_slices").overwrite(slices).drop("audio")


def extract_detection_clips(
    spark: SparkSession, data: LakeSource = None, *, iteration_id: int | None = None
) -> DataFrame:
    """Write every sound event from each project's latest finished run as a WAV file for review.

    Files are written to ``iterations/<id>/Detections/<label id>/<recording>-<start>.wav`` in the
    source audio format. The per-event results, including failed extractions, replace the run's
    rows in ``detection_clips`` and are returned. Reruns write the same files and never delete any.
    """
    lake = Lake.of(spark, data)
    has_iteration_id = iteration_id is not None
    runs = (
        inputs.get_iterations_by_id(lake, [iteration_id])
        if has_iteration_id
        else inputs.get_latest_finished_iterations(lake)
    )
    runs = broadcast_if_small(runs)
    event_key = ["iteration_id", "file_name", "label_id", "start_secs"]
    outputs = lake.read("model_outputs").join(runs, "iteration_id", "left_semi")
    recordings = materialize_with_size(
        inputs.recordings(lake, runs).select(*event_key[:2], "full_path")
    )
    events = detections.merge_events(detections.deduplicate_detections(outputs))
    events = skew_safe_join(
        events, recordings, event_key[:2], "left", offset="start_secs"
    )
    events = materialize(
        events.selectExpr(*event_key, "end_secs", "full_path AS source_path")
    )
    folder = F.expr("concat('iterations/', iteration_id, '/Detections/', label_id)")
    output_file = paths.join_path(
        folder, paths.clip_file_name("file_name", "start_secs")
    )
    files = (
        extract_audio_ranges(events, lake.store)
        .repartition(round_up_to_core_multiple(events, 1), *event_key)
        .withColumn("target", F.when(F.col("status") == "ok", output_file))
        .withColumns({"output_file": F.col("target"), "rms": audio.rms("audio")})
        .withColumnRenamed("audio", "content")
    )
    extracted_clips = write_files(files.drop("end_secs"), lake.output, encode_wav)
    results = events.join(extracted_clips, event_key, "left").fillna(
        {"status": "missing"}
    )
    return lake.replace_iterations("detection_clips", runs, results)


def build_clip_manifest(
    lake: Lake, labeled_clips: DataFrame, project_recordings: DataFrame
) -> DataFrame:
    """Build the manifest for ``labeled_clips``, with each clip's source and output paths."""
    clips = catalog.join_clips_to_projects(
        labeled_clips,
        project_recordings,
        lake.read("sound_labels"),
        lake.read("annotators"),
    )
    folder = F.expr("concat(project_name, '/Samples/', label)")
    output_file = paths.join_path(
        folder, paths.clip_file_name("file_name", "offset_secs")
    )
    manifest = clips.select(
        "project_id",
        "path",
        "file_name",
        "offset_secs",
        "label_id",
        paths.join_path("path", "file_name").alias("source_path"),
        output_file.alias("output_file"),
    )
    return materialize(manifest)


def write_clips(
    lake: Lake, manifest: DataFrame, present: DataFrame | None = None
) -> DataFrame:
    """Extract each distinct manifest clip and write each file once, from the smallest source path.

    A file listed in ``present`` is overwritten only if the new source path sorts before its
    existing one. Returns the clips without their audio; ``target`` is set for those written.
    """
    segments = manifest.select(*_CLIP_KEY).distinct()
    write_condition = "rank = 1 AND status = 'ok'"
    if present is not None:
        existing_sources = present.selectExpr(
            "output_file", "source_path AS present_source"
        )
        segments = segments.join(existing_sources, "output_file", "left")
        write_condition += (
            " AND (present_source IS NULL OR source_path < present_source)"
        )
    # Salt clips that produce no file, so they are ranked separately and do not skew a partition.
    salt = F.expr(
        "IF(status != 'ok' OR output_file IS NULL, (source_path, offset_secs), NULL)"
    )
    dedup_window = Window.partitionBy("output_file", salt).orderBy(
        "source_path", "offset_secs"
    )
    extracted_clips = (
        extract_audio_clips(segments, lake.store, lake.settings.clip_secs)
        .withColumn("rank", F.row_number().over(dedup_window))
        .select(
            *_CLIP_KEY,
            "status",
            "n_frames",
            audio.rms("audio").alias("rms"),
            F.expr(f"CASE WHEN {write_condition} THEN output_file END AS target"),
            F.col("audio").alias("content"),
        )
    )
    return write_files(extracted_clips, f"{lake.output}/{CLIPS_FOLDER}", encode_wav)


def register_clip_files(lake: Lake, extracted_clips: DataFrame) -> None:
    """Upsert the files written by ``write_clips`` into ``clip_files``."""
    lake.table("clip_files").upsert(
        extracted_clips.filter("target IS NOT NULL"), ["output_file"]
    )


def with_extraction_status(
    manifest: DataFrame, extracted_clips: DataFrame
) -> DataFrame:
    """Return each manifest row with its extraction ``status`` and, on success, its output file."""
    join_condition = F.expr(
        " AND ".join(f"clip.{column} <=> cut.{column}" for column in _CLIP_KEY)
    )
    return (
        manifest.alias("clip")
        .join(extracted_clips.alias("cut"), join_condition)
        .selectExpr(
            "clip.* EXCEPT (source_path, output_file)",
            "status",
            "CASE WHEN status = 'ok' THEN clip.output_file END AS output_file",
            "n_frames",
            "rms",
        )
    )
