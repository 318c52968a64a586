"""Jobs that process the recording catalog and its labels without reading audio."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sonolake.functions import paths
from sonolake.lake import LakeSource, Lake
from sonolake.operators import catalog, training_sets
from sonolake.operators.iterations import RUN, TRAIN
from sonolake.operators.scale import materialize_with_size
from sonolake.plans import inputs
from sonolake.runtime import run_concurrently
from sonolake.sources.uploads import list_uploads

DEFAULT_PROJECT = "Orvane's Deep"


def clip_manifest(
    spark: SparkSession, data: LakeSource = None, *, project: str = DEFAULT_PROJECT
) -> DataFrame:
    """List one project's labelled clips with folder, label, sub-label and annotator.

    A clip appears once per matching catalog row and join path to the project. Clips with an unknown
    label or annotator are dropped. ``project`` is compared as a literal, so it needs no escaping.
    """
    lake = Lake.of(spark, data)
    labels = lake.read("sound_labels")
    project_files = inputs.chains(lake).filter(F.col("project_name") == project)
    clips = catalog.join_clips_to_projects(
        lake.read("labeled_clips"), project_files, labels, lake.read("annotators")
    )
    return catalog.lookup_name(clips, labels, "sub_label_id", "sub_label").select(
        "path",
        "file_name",
        "offset_secs",
        "label",
        "sub_label",
        "certain",
        "notes",
        "modified",
        "user_name",
    )


def recordings_in_scope(spark: SparkSession, data: LakeSource = None) -> DataFrame:
    """Join each catalogued recording to its recorder's station and project.

    A recorder listed at two stations produces rows for both. Rows without a project are dropped.
    """
    project_files = inputs.chains(Lake.of(spark, data))
    return project_files.select(
        "project_id", "project_name", "station_id", "sn", "path", "file_name"
    )


def training_manifest(
    spark: SparkSession, data: LakeSource = None, *, iteration_id: int | None = None
) -> DataFrame:
    """List each queued iteration's training clips (marked certain), with class and target file.

    Labels, clips and catalog rows are not deduplicated, so duplicates fan out in the joins.
    """
    lake = Lake.of(spark, data)
    iterations = inputs.iterations(lake, TRAIN.ready, iteration_id)
    label_classes = training_sets.with_class_id(lake.read("model_labels")).join(
        iterations, "iteration_id"
    )
    classes, project_files = run_concurrently(
        spark,
        lambda: materialize_with_size(label_classes),
        lambda: materialize_with_size(
            inputs.chains(lake).select("project_id", "path", "file_name")
        ),
    )
    clips = training_sets.get_certain_clips(lake.read("labeled_clips"))
    return training_sets.join_clips_to_classes(classes, clips, project_files).select(
        "iteration_id",
        "path",
        "file_name",
        "offset_secs",
        "label_id",
        "combine_with_id",
        "class_id",
        paths.sample_file_path().alias("target_file"),
    )


def scoring_manifest(
    spark: SparkSession, data: LakeSource = None, *, iteration_id: int | None = None
) -> DataFrame:
    """List the distinct recordings that each queued iteration must score, with full paths."""
    lake = Lake.of(spark, data)
    recordings = inputs.recordings(
        lake, inputs.iterations(lake, RUN.ready, iteration_id)
    )
    return recordings.select("iteration_id", "file_name", "path", "full_path")


def dedupe_recordings(spark: SparkSession, data: LakeSource = None) -> DataFrame:
    """Deduplicate the catalog by file name and report which names are ambiguous."""
    return catalog.summarize_file_names(Lake.of(spark, data).read("audio_files"))


def iteration_classes(spark: SparkSession, data: LakeSource = None) -> DataFrame:
    """Map each iteration's labels to training classes and flag likely misconfigurations.

    ``is_split``: the label maps to several classes. ``is_chained``: its class is itself combined
    into another, which training does not resolve transitively.
    """
    lake = Lake.of(spark, data)
    classes = training_sets.with_class_id(lake.read("model_labels"))
    flagged = training_sets.flag_combinations(classes)
    return catalog.lookup_name(
        flagged, lake.read("sound_labels"), "class_id", "class_name"
    ).select(
        "iteration_id", "label_id", "class_id", "class_name", "is_split", "is_chained"
    )


def upload_listing(spark: SparkSession, data: LakeSource = None) -> DataFrame:
    """List the files in the store's upload folders and flag those accepted for training."""
    uploads = list_uploads(Lake.of(spark, data).store.below(paths.UPLOADS_FOLDER))
    return uploads.select(
        "path", "label_id", "file_name", "suffix", "size_bytes", "accepted"
    )


def external_upload_counts(spark: SparkSession, data: LakeSource = None) -> DataFrame:
    """Count the uploaded WAV files available for training per iteration and label."""
    lake = Lake.of(spark, data)
    return (
        training_sets.with_class_id(lake.read("model_labels"))
        .join(inputs.uploads(lake).groupBy("label_id").count(), "label_id", "left")
        .selectExpr(
            "iteration_id", "label_id", "class_id", "zeroifnull(count) AS n_uploads"
        )
    )


def training_class_counts(spark: SparkSession, data: LakeSource = None) -> DataFrame:
    """Count distinct clips per iteration and class to show whether there is enough training data."""
    lake = Lake.of(spark, data)
    classes = training_sets.with_class_id(lake.read("model_labels"))
    return training_sets.count_class_clips(
        classes.join(inputs.get_all_iterations(lake), "iteration_id"),
        lake.read("labeled_clips"),
        inputs.chains(lake).select("project_id", "file_name").distinct(),
    )


def dropped_clip_audit(spark: SparkSession, data: LakeSource = None) -> DataFrame:
    """Report labelled clips that are excluded from every project's manifest, with the reason.

    The full rows are written to the ``dropped_clips`` quarantine table.
    """
    lake = Lake.of(spark, data)
    dropped_clips = catalog.find_dropped_clips(
        lake.read("labeled_clips"),
        inputs.chains(lake, "left"),
        lake.read("sound_labels"),
        lake.read("annotators"),
    )
    quarantined_clips = lake.table("dropped_clips").overwrite(dropped_clips)
    return quarantined_clips.select(
        "file_name", "offset_secs", "label_id", "user_id", "modified", "reason"
    )


def catalog_store_reconciliation(
    spark: SparkSession, data: LakeSource = None
) -> DataFrame:
    """Reconcile the catalog with the store to find files that would fail a run or go unscored."""
    lake = Lake.of(spark, data)
    return catalog.reconcile_catalog(
        lake.read("audio_files"), lake.read("stored_files")
    )
