"""Catalog joins and reconciliation for recordings, their projects and their labelled clips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sonolake.functions import paths
from sonolake.operators.scale import skew_safe_join, materialize_with_size


def join_to_projects(
    audio_files: DataFrame,
    equipment: DataFrame,
    stations: DataFrame,
    projects: DataFrame,
    how: str = "inner",
) -> DataFrame:
    """Join catalog rows to projects through equipment and stations, returning one row per match.

    With ``how="left"``, unmatched rows are kept, with nulls from the first unmatched join onwards.
    """
    deployments = equipment.selectExpr("serial_number", "station_id AS placed_at")
    stations = stations.selectExpr("id AS station_id", "project_id AS part_of")
    projects = projects.selectExpr("id AS project_id", "name AS project_name")
    return (
        audio_files.selectExpr("path", "name AS file_name", "sn")
        .join(deployments, F.expr("sn = serial_number"), how)
        .join(stations, F.expr("placed_at = station_id"), how)
        .join(projects, F.expr("part_of = project_id"), how)
        .drop("placed_at", "part_of")
    )


def deduplicate_recordings(
    recording_projects: DataFrame, group_column: str
) -> DataFrame:
    """Deduplicate file names within each project or station, keeping the minimum ``path``."""
    return (
        recording_projects.filter("file_name IS NOT NULL")
        .groupBy(group_column, "file_name")
        .agg(F.min("path").alias("path"))
        .withColumn("full_path", paths.join_path("path", "file_name"))
    )


def summarize_file_names(audio_files: DataFrame) -> DataFrame:
    """Return each file name's row count, minimum path and serial, and distinct count of each."""
    return (
        audio_files.filter("name IS NOT NULL")
        .groupBy(F.col("name").alias("file_name"))
        .agg(
            F.min("path").alias("path"),
            F.min("sn").alias("sn"),
            F.count("*").alias("n_rows"),
            F.count_distinct("path").alias("n_paths"),
            F.count_distinct("sn").alias("n_serials"),
        )
    )


def lookup_name(
    df: DataFrame,
    lookup_df: DataFrame,
    id_column: str,
    name_column: str,
    how: str = "left",
) -> DataFrame:
    """Look up ``id_column`` in a table of ``id`` and ``name``; an inner join drops unknown ids."""
    names = lookup_df.selectExpr(f"id AS {id_column}", f"name AS {name_column}")
    return df.join(names, id_column, how)


def join_clips_to_projects(
    labeled_clips: DataFrame,
    recording_projects: DataFrame,
    sound_labels: DataFrame,
    annotators: DataFrame,
) -> DataFrame:
    """Join clips with a known label and annotator to their recording's projects, one row per match.

    The join is skew-safe because a single recording may account for any share of the clips.
    """
    clips = lookup_name(labeled_clips, sound_labels, "label_id", "label", "inner")
    clips = lookup_name(clips, annotators, "user_id", "user_name", "inner")
    return skew_safe_join(
        clips, materialize_with_size(recording_projects), ["file_name"]
    )


def find_dropped_clips(
    labeled_clips: DataFrame,
    recording_projects: DataFrame,
    sound_labels: DataFrame,
    annotators: DataFrame,
) -> DataFrame:
    """Return the clips ``join_clips_to_projects`` drops, each with the first applicable ``reason``.

    ``recording_projects`` must include unmatched recordings (``join_to_projects`` with a left join).
    """
    match_flags = recording_projects.groupBy("file_name").agg(
        F.expr("any(serial_number IS NOT NULL) AS has_equipment"),
        F.expr("any(station_id IS NOT NULL) AS has_station"),
        F.expr("any(project_id IS NOT NULL) AS has_project"),
    )
    reason = """CASE
        WHEN has_equipment IS NULL THEN 'no_recording'
        WHEN has_label IS NULL THEN 'no_label'
        WHEN has_annotator IS NULL THEN 'no_annotator'
        WHEN NOT has_equipment THEN 'no_equipment'
        WHEN NOT has_station THEN 'no_station'
        WHEN NOT has_project THEN 'no_project'
    END AS reason"""
    return (
        skew_safe_join(
            labeled_clips, materialize_with_size(match_flags), ["file_name"], "left"
        )
        .join(
            sound_labels.selectExpr("id AS label_id", "true AS has_label"),
            "label_id",
            "left",
        )
        .join(
            annotators.selectExpr("id AS user_id", "true AS has_annotator"),
            "user_id",
            "left",
        )
        .selectExpr(*labeled_clips.columns, reason)
        .filter("reason IS NOT NULL")
    )


def reconcile_catalog(audio_files: DataFrame, files: DataFrame) -> DataFrame:
    """Classify each recording path in the catalog or in storage as present, missing or unlisted."""
    catalog_paths = (
        audio_files.select(paths.join_path("path", "name").alias("full_path"))
        .filter("full_path IS NOT NULL")
        .groupBy("full_path")
        .agg(F.count("*").alias("n_rows"))
    )
    path = F.col("full_path")
    is_recording = (
        paths.is_wav(path)
        & ~path.startswith(paths.TRAINING_DATA_FOLDER)
        & ~path.startswith(paths.ITERATIONS_FOLDER)
    )
    return (
        catalog_paths.join(
            files.selectExpr("path AS full_path", "size_bytes"), "full_path", "full"
        )
        .filter(F.col("n_rows").isNotNull() | is_recording)
        .selectExpr(
            "full_path",
            """CASE WHEN n_rows IS NULL THEN 'unlisted' WHEN size_bytes IS NULL THEN 'missing'
                ELSE 'present' END AS state""",
            "zeroifnull(n_rows) AS n_catalog_rows",
            "size_bytes",
        )
    )
