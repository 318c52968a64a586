"""Jobs that read saved models and score documents, and publish the scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sonolake.functions.numbers import array_sum
from sonolake.lake import LakeSource, Lake
from sonolake.models import LINEAR_CLASSIFIER
from sonolake.models.linear import parse_models
from sonolake.operators import catalog, detections, evaluation, scoring, training_sets
from sonolake.operators.iterations import RUN
from sonolake.operators.scale import materialize
from sonolake.plans import inputs
from sonolake.runtime import run_concurrently
from sonolake.sources.score_documents import (
    audit_documents,
    flatten_scores,
    read_documents,
)


def load_saved_models(spark: SparkSession, data: LakeSource = None) -> DataFrame:
    """Validate every iteration's saved model and list its classes in score order.

    An unusable model produces a single row with ``class_ix`` -1.
    """
    lake = Lake.of(spark, data)
    explode_expr = (
        "posexplode_outer(CASE WHEN usable THEN model.classes END) AS (ix, label_id)"
    )
    classes = parse_models(inputs.model_files(lake, LINEAR_CLASSIFIER)).selectExpr(
        "*", explode_expr
    )
    squared_weights = F.expr("transform(model.weights[ix], weight -> weight * weight)")
    return catalog.lookup_name(
        classes, lake.read("sound_labels"), "label_id", "label_name"
    ).select(
        "iteration_id",
        F.expr("coalesce(ix, -1) AS class_ix"),
        "usable",
        "label_id",
        "label_name",
        F.expr("model.bias[ix] AS bias"),
        F.sqrt(array_sum(squared_weights)).alias("weight_norm"),
    )


def parse_score_documents(spark: SparkSession, data: LakeSource = None) -> DataFrame:
    """Flatten the score documents into one row per block and class, without thresholding."""
    return flatten_scores(
        read_documents(inputs.read_iteration_files(Lake.of(spark, data)))
    )


def pack_score_documents(spark: SparkSession, data: LakeSource = None) -> DataFrame:
    """Group deduplicated detections into one JSON score document per iteration and recording."""
    outputs = Lake.of(spark, data).read("model_outputs")
    return detections.build_score_documents(detections.deduplicate_detections(outputs))


def score_document_audit(spark: SparkSession, data: LakeSource = None) -> DataFrame:
    """Validate the score documents and count the entries that publishing would skip.

    Malformed documents are quarantined in ``malformed_score_documents``.
    """
    lake = Lake.of(spark, data)
    audited = materialize(
        audit_documents(read_documents(inputs.read_iteration_files(lake)))
    )
    _quarantine_malformed_documents(lake, audited)
    return audited.drop("path", "modified", "well_formed", "content")


def tune_class_thresholds(spark: SparkSession, data: LakeSource = None) -> DataFrame:
    """Tune each class's detection threshold using a run's saved scores and human labels.

    Only windows with a label marked ``certain`` are used. Returns the threshold that maximizes F1,
    with its precision and recall.
    """
    lake = Lake.of(spark, data)
    labeled_scores = evaluation.judge_scores(
        parse_score_documents(spark, lake),
        lake.read("labeled_clips"),
        training_sets.with_class_id(lake.read("model_labels")),
        lake.settings.clip_secs,
    )
    return evaluation.best_thresholds(labeled_scores)


def append_model_outputs(spark: SparkSession, data: LakeSource = None) -> DataFrame:
    """Atomically append all document scores that meet the threshold to ``model_outputs``.

    Rows are not deduplicated against the table, but an unchanged document is published only once.
    Malformed documents are quarantined. Returns the full table, with ``is_new`` flagging the rows
    from the documents.
    """
    lake = Lake.of(spark, data)
    documents = materialize(read_documents(inputs.read_iteration_files(lake)))
    outputs = scoring.to_model_outputs(flatten_scores(documents), lake.settings)
    receipts = scoring.build_receipts(
        documents.filter("well_formed"), "content_hash", lake.settings
    )
    counts, *_ = run_concurrently(
        spark,
        lambda: detections.count_published_rows(outputs),
        lambda: _quarantine_malformed_documents(lake, documents),
        lambda: lake.table("model_outputs").publish(outputs, receipts),
    )
    return detections.flag_new_rows(lake.read("model_outputs"), counts)


def replace_iteration_outputs(
    spark: SparkSession, data: LakeSource = None, *, iteration_id: int | None = None
) -> DataFrame:
    """Publish reruns by replacing their rows in ``model_outputs`` instead of appending duplicates.

    All existing rows are deleted for each finished iteration with a well-formed score document,
    even if no new score meets the threshold. Returns the full table, with ``is_new`` flagging the
    new rows.
    """
    lake = Lake.of(spark, data)
    finished_iterations = inputs.iterations(lake, RUN.done, iteration_id)
    documents = read_documents(
        inputs.read_iteration_files(lake, iteration_id), finished_iterations
    )
    documents = materialize(documents.filter("well_formed"))
    outputs = scoring.to_model_outputs(flatten_scores(documents), lake.settings)
    lake.replace_iterations(
        "model_outputs", documents.select("iteration_id").distinct(), outputs
    )
    return detections.flag_new_rows(
        lake.read("model_outputs"), detections.count_published_rows(outputs)
    )


def _quarantine_malformed_documents(lake: Lake, documents: DataFrame) -> None:
    lake.table("malformed_score_documents").overwrite(
        documents.filter("NOT well_formed")
    )
