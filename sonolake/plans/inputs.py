"""Input reads and joins shared across jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sonolake.functions import paths
from sonolake.lake import Lake
from sonolake.models import classifier_of
from sonolake.models.classifier import Classifier
from sonolake.operators import catalog, training_sets
from sonolake.operators.iterations import RUN, with_project_id
from sonolake.operators.scale import SizedDataFrame, materialize_with_size
from sonolake.sources import reports, saved_models
from sonolake.sources.uploads import list_uploads


def chains(lake: Lake, how: str = "inner") -> DataFrame:
    """Join the audio file catalog to its stations and projects."""
    tables = ("audio_files", "equipment", "monitoring_stations", "projects")
    return catalog.join_to_projects(*map(lake.read, tables), how)


def get_all_iterations(lake: Lake) -> DataFrame:
    """Return every iteration with its ``project_id``."""
    return with_project_id(
        *map(lake.read, ("model_iterations", "ml_models", "projects"))
    )


def iterations(lake: Lake, status: str, iteration_id: int | None = None) -> DataFrame:
    """Return the ``iteration_id`` and ``project_id`` of the iterations a job should process.

    Filters by ``status``. If ``iteration_id`` is given, selects only that iteration, regardless
    of its status.
    """
    if iteration_id is not None:
        return get_iterations_by_id(lake, [iteration_id])
    iterations_df = get_all_iterations(lake).filter(F.col("status") == status)
    return lake.pinned(iterations_df.select("iteration_id", "project_id"))


def get_iterations_by_id(lake: Lake, ids: Sequence[int]) -> DataFrame:
    """Return ``iteration_id`` and ``project_id`` for a small list of iteration ids."""
    iterations_df = get_all_iterations(lake).filter(F.col("iteration_id").isin(*ids))
    return iterations_df.select("iteration_id", "project_id")


def get_latest_finished_iterations(lake: Lake) -> DataFrame:
    """Return each project's latest finished run, breaking ties by highest ``iteration_id``."""
    return (
        get_all_iterations(lake)
        .filter(f"status = '{RUN.done}' AND project_id IS NOT NULL")
        .groupBy("project_id")
        .agg(F.expr("max_by(iteration_id, (updated, iteration_id)) AS iteration_id"))
    )


def classes(lake: Lake, iterations_df: DataFrame) -> SizedDataFrame:
    """Return the distinct labels and classes of the given iterations, with their projects."""
    labels = training_sets.with_class_id(lake.read("model_labels")).join(
        iterations_df, "iteration_id"
    )
    return materialize_with_size(labels.drop("combine_with_id").distinct())


def recordings(lake: Lake, iterations_df: DataFrame) -> DataFrame:
    """Return the deduplicated recordings of each given iteration's project."""
    return catalog.deduplicate_recordings(chains(lake), "project_id").join(
        iterations_df, "project_id"
    )


def uploads(lake: Lake) -> DataFrame:
    """Return the uploaded files accepted for training, with ``label_id`` and ``file_name``."""
    return list_uploads(lake.store.below(paths.UPLOADS_FOLDER)).filter("accepted")


def read_iteration_files(lake: Lake, iteration_id: int | None = None) -> DataFrame:
    """Read the stored files for one iteration, or for all iterations by default."""
    subfolder = "" if iteration_id is None else f"{iteration_id:d}/"
    return lake.store.below(paths.ITERATIONS_FOLDER + subfolder)


def read_output_reports(lake: Lake, iteration_id: int | None = None) -> DataFrame:
    """Read the training reports in the output folder for one iteration, or for all by default."""
    folder = "*" if iteration_id is None else f"{iteration_id:d}"
    return lake.written_files(f"iterations/{folder}/{reports.REPORT_FILE}")


def read_latest_report_files(lake: Lake, iteration_id: int | None = None) -> DataFrame:
    """Union the stored and output reports, keeping the latest when both have the same path."""
    stored, written = (
        files.filter(reports.is_report())
        .select("path", "modified", "content")
        .alias(name)
        for name, files in (
            ("stored", read_iteration_files(lake, iteration_id)),
            ("written", read_output_reports(lake, iteration_id)),
        )
    )
    same_path = F.expr("stored.path = written.path")
    stored_is_newer = F.expr("stored.modified > written.modified")
    return stored.join(written, same_path & ~stored_is_newer, "left_anti").union(
        written.join(stored, same_path & stored_is_newer, "left_anti")
    )


def model_files(lake: Lake, classifier: Classifier) -> DataFrame:
    """Return each iteration's model file from the output folder, falling back to the stored one."""
    file_name = classifier.model_file
    output_models = saved_models.model_files(
        lake.written_files(f"iterations/*/{file_name}"), file_name
    )
    return saved_models.prefer(
        output_models, saved_models.model_files(read_iteration_files(lake), file_name)
    )


def load_usable_models(lake: Lake, iterations_df: DataFrame) -> SizedDataFrame:
    """Load the given iterations' usable saved models, with their size for broadcast decisions."""
    classifier = classifier_of(lake.settings)
    files = model_files(lake, classifier).join(
        iterations_df, "iteration_id", "left_semi"
    )
    return materialize_with_size(classifier.load(files))
