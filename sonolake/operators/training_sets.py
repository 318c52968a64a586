"""Select each iteration's training clips and uploads, and assign them to classes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sonolake.functions import paths
from sonolake.functions.numbers import is_finite
from sonolake.operators.scale import SizedDataFrame, skew_safe_join

EXAMPLE_KEY = ("iteration_id", "class_id", "clip_name")
# One example in this many is held out for testing.
TEST_SPLIT_MODULUS = 5


def with_class_id(model_labels: DataFrame) -> DataFrame:
    """Add each model label's training ``class_id``, preserving duplicate rows.

    The class is ``combine_with_id``, or the label itself if that is null or 0. Combinations are
    resolved one level deep only.
    """
    return model_labels.filter(
        "iteration_id IS NOT NULL AND label_id IS NOT NULL"
    ).selectExpr(
        "iteration_id",
        "label_id",
        "zeroifnull(combine_with_id) AS combine_with_id",
        "coalesce(nullifzero(combine_with_id), label_id) AS class_id",
    )


def flag_combinations(classes: DataFrame) -> DataFrame:
    """Return distinct label-to-class mappings, flagging split labels and chained combinations."""
    mappings = classes.select("iteration_id", "label_id", "class_id").distinct()
    label_flags = classes.groupBy("iteration_id", "label_id").agg(
        F.expr("min(class_id) != max(class_id) AS is_split"),
        F.expr("any(class_id != label_id) AS moves_on"),
    )
    class_flags = label_flags.selectExpr(
        "iteration_id", "label_id AS class_id", "moves_on"
    )
    return (
        mappings.join(label_flags.drop("moves_on"), ["iteration_id", "label_id"])
        .join(class_flags, ["iteration_id", "class_id"], "left")
        .withColumn("is_chained", F.expr("class_id != label_id AND moves_on IS TRUE"))
        .drop("moves_on")
    )


def count_class_clips(
    classes: DataFrame, labeled_clips: DataFrame, project_files: DataFrame
) -> DataFrame:
    """Count each class's labels, certain clips and uncertain clips within its ``project_id``.

    ``project_files`` must be unique by project and file name. Clips are pre-aggregated by project
    and label to avoid join fan-out across iterations.
    """
    sum_exprs = [
        F.expr(f"zeroifnull(sum({name})) AS {name}")
        for name in ("n_certain", "n_uncertain")
    ]
    label_counts = (
        labeled_clips.filter(is_finite("offset_secs"))
        .groupBy("label_id", "file_name", "offset_secs")
        .agg(F.expr("any(certain IS TRUE) AS certain"))
        .groupBy("label_id", "file_name")
        .agg(
            F.expr("count_if(certain) AS n_certain"),
            F.expr("count_if(!certain) AS n_uncertain"),
        )
        .join(project_files, "file_name")
        .groupBy("project_id", "label_id")
        .agg(*sum_exprs)
    )
    return (
        classes.select("iteration_id", "project_id", "class_id", "label_id")
        .distinct()
        .join(label_counts, ["project_id", "label_id"], "left")
        .groupBy("iteration_id", "class_id")
        .agg(F.count("*").alias("n_labels"), *sum_exprs)
    )


def get_certain_clips(labeled_clips: DataFrame) -> DataFrame:
    """Return clips marked certain, with ``clip_name`` as ``<label>-<recording>-<offset>.wav``."""
    clip_name = F.concat(
        F.expr("label_id || '-'"), paths.clip_file_name("file_name", "offset_secs")
    )
    return labeled_clips.filter("certain").select(
        "label_id", "file_name", "offset_secs", clip_name.alias("clip_name")
    )


def join_clips_to_classes(
    classes: SizedDataFrame, clips: DataFrame, project_files: SizedDataFrame
) -> DataFrame:
    """Join clips to projects by file name, then to classes by project and label, keeping duplicates."""
    return skew_safe_join(
        skew_safe_join(clips, project_files, ["file_name"]),
        classes,
        ["project_id", "label_id"],
    )


def get_example_sources(
    classes: SizedDataFrame,
    labeled_clips: DataFrame,
    recordings: SizedDataFrame,
    uploads: DataFrame,
) -> DataFrame:
    """Return the distinct clip positions and uploads that are candidate sources for each example.

    ``classes`` and ``recordings`` (project, folder and file name) must already be deduplicated.
    """
    clip_sources = join_clips_to_classes(
        classes, get_certain_clips(labeled_clips).distinct(), recordings
    ).select(
        *EXAMPLE_KEY,
        F.lit("clip").alias("source"),
        paths.join_path("path", "file_name").alias("source_path"),
        "file_name",
        "offset_secs",
    )
    upload_sources = uploads.join(classes.for_join, "label_id").selectExpr(
        "iteration_id",
        "class_id",
        "file_name AS clip_name",
        "'upload' AS source",
        "path AS source_path",
    )
    return clip_sources.unionByName(upload_sources, allowMissingColumns=True)


def choose_examples(candidates: DataFrame) -> DataFrame:
    """Set ``is_chosen`` on one row per example (``status`` ok) and one row per failed source.

    If several valid sources share a name, prefer uploads over clips, then the smallest path.
    """
    # Each failed source gets its own window partition, so it is always kept.
    failed_source_key = F.expr(
        "IF(status != 'ok', (source_path, file_name, offset_secs), NULL)"
    )
    priority_window = Window.partitionBy(*EXAMPLE_KEY, failed_source_key).orderBy(
        F.expr("source != 'upload'"), "source_path", "file_name"
    )
    return candidates.withColumn("is_chosen", F.row_number().over(priority_window) == 1)


def assign_train_test_split(clip_name: Column | str) -> Column:
    """Assign ``train`` or ``test`` based only on a hash of the clip name.

    This keeps an example in the same split across runs, clusters, classes and iterations.
    """
    return F.when(
        F.pmod(F.xxhash64(clip_name), TEST_SPLIT_MODULUS) == 0, "test"
    ).otherwise("train")
