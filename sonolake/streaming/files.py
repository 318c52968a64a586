"""Streaming jobs that process new files in the file store."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sonolake.lake import LakeSource, Lake
from sonolake.operators import detections, scoring
from sonolake.operators.iterations import RUN
from sonolake.operators.scale import materialize
from sonolake.operators.scoring import RECORDING_KEY
from sonolake.plans import inputs
from sonolake.plans.scoring import (
    Runs,
    classify_recordings,
    current_scores,
    publish_detections,
)
from sonolake.runtime import run_concurrently
from sonolake.sources import reports
from sonolake.sources.score_documents import (
    flatten_scores,
    is_score_document,
    read_documents,
)
from sonolake.sources.store import RowStore, build_path_range_filter
from sonolake.streaming.runner import run_stream

# Matches the empty and hidden files that Spark's file stream source skips.
_IS_HIDDEN = "size_bytes = 0 OR path RLIKE '/([.]|_[^/=]*(/|$))'"


def stream_score_recordings(spark: SparkSession, data: LakeSource = None) -> DataFrame:
    """Score incoming recordings with the models of the iterations that are ready to run.

    The catalog and models are fixed at startup. Each micro-batch appends its detections to
    ``model_outputs``, skipping those already published by any job, writes all scores to
    ``block_scores``, and upserts the status of each file, including unreadable ones, into
    ``scoring_file_status``. Returns the detections so far.
    """
    lake = Lake.of(spark, data)
    runs = Runs.of(lake, inputs.iterations(lake, RUN.ready))
    is_in_range = build_path_range_filter(
        runs.scorable().rows.selectExpr("full_path AS path")
    )

    def select_candidate_files(files_df: DataFrame) -> DataFrame:
        # Tasks read byte ranges from ``location``, so the stream need not load the full content.
        return (
            files_df.drop("content") if "location" in files_df.columns else files_df
        ).filter(is_in_range)

    def score_batch(files_df: DataFrame) -> None:
        classified_df = materialize(classify_recordings(lake, runs, RowStore(files_df)))
        scores_df = scoring.explode_class_scores(classified_df)
        extents_df = scoring.get_extents_from_blocks(classified_df)
        status_df = scoring.get_file_status(
            runs.recordings.rows, extents_df, runs.models.for_join, only_stored=True
        )
        run_concurrently(
            spark,
            lambda: publish_detections(lake, scores_df),
            lambda: lake.table("block_scores").replace(
                extents_df.select(RECORDING_KEY), scores_df
            ),
            lambda: lake.table("scoring_file_status").upsert(status_df, RECORDING_KEY),
        )

    _stream_store_files(lake, "score_recordings", select_candidate_files, score_batch)
    return scoring.to_model_outputs(current_scores(lake, runs), lake.settings)


def stream_publish_scores(spark: SparkSession, data: LakeSource = None) -> DataFrame:
    """Replace a recording's rows in ``model_outputs`` whenever its score document arrives.

    A document with no scores meeting the threshold only deletes existing rows. A malformed one
    leaves the table unchanged and is recorded in ``malformed_score_documents``. Returns the full
    table, with ``is_new`` flagging the published rows.
    """
    lake = Lake.of(spark, data)

    def publish_batch(files_df: DataFrame) -> None:
        documents_df = materialize(_deduplicate_files(read_documents(files_df), "path"))
        replace_keys_df = documents_df.filter("well_formed").select(RECORDING_KEY)
        outputs_df = scoring.to_model_outputs(
            flatten_scores(documents_df), lake.settings
        )
        malformed_df = documents_df.filter("NOT well_formed")
        run_concurrently(
            spark,
            lambda: lake.table("model_outputs").replace(replace_keys_df, outputs_df),
            lambda: lake.table("malformed_score_documents").upsert(
                malformed_df, ["path"]
            ),
        )

    _stream_store_files(
        lake, "publish_scores", lambda df: df.filter(is_score_document()), publish_batch
    )
    valid_documents_df = read_documents(inputs.read_iteration_files(lake)).filter(
        "well_formed"
    )
    scores_df = flatten_scores(_deduplicate_files(valid_documents_df, "path"))
    published_counts_df = detections.count_published_rows(
        scoring.to_model_outputs(scores_df, lake.settings)
    )
    return detections.flag_new_rows(lake.read("model_outputs"), published_counts_df)


def stream_evaluation_reports(
    spark: SparkSession, data: LakeSource = None
) -> DataFrame:
    """Update each iteration's errors and accuracy from reports, which may arrive out of order.

    Every report is upserted into ``evaluation_reports``. It replaces its iteration's rows in
    ``training_errors`` only if no newer report has been processed. Reports that training has
    already written to the output are included. Returns one row per iteration.
    """
    lake = Lake.of(spark, data)

    def get_latest_reports() -> DataFrame:
        latest_aggs = reports.newest("report_path", "modified", "n_errors", "accuracy")
        by_iteration = lake.read("evaluation_reports").groupBy("iteration_id")
        return by_iteration.agg(F.expr("count(*) AS n_reports"), *latest_aggs)

    def publish_batch(files_df: DataFrame) -> None:
        existing_df = lake.read("evaluation_reports").selectExpr(
            "report_path AS held", "modified AS at"
        )
        incoming_df = _deduplicate_files(reports.read_reports(files_df), "report_path")
        is_outdated = F.expr("report_path = held AND modified < at")
        incoming_df = materialize(
            incoming_df.join(existing_df, is_outdated, "left_anti")
        )
        totals_df = reports.totals(incoming_df).withColumnRenamed(
            "n_listed", "n_errors"
        )
        lake.table("evaluation_reports").upsert(totals_df, ["report_path"])
        latest_df = incoming_df.join(get_latest_reports(), "report_path", "left_semi")
        lake.replace_iterations(
            "training_errors", latest_df, reports.mistakes(latest_df)
        )

    if not (output_reports_df := inputs.read_output_reports(lake)).isEmpty():
        publish_batch(output_reports_df)
    is_report = reports.is_report()
    _stream_store_files(
        lake, "evaluation_reports", lambda df: df.filter(is_report), publish_batch
    )
    return get_latest_reports()


def _stream_store_files(
    lake: Lake,
    stream_name: str,
    select_files: Callable[[DataFrame], DataFrame],
    process_files: Callable[[DataFrame], None],
) -> None:
    """Stream the selected files to ``process_files``; hidden files are processed on every startup."""
    if (
        lake.files
        and not (
            hidden_df := select_files(lake.read("stored_files").filter(_IS_HIDDEN))
        ).isEmpty()
    ):
        process_files(hidden_df)
    run_stream(
        lake,
        stream_name,
        select_files(lake.stream("stored_files")),
        lambda df, _: process_files(df),
    )


def _deduplicate_files(files_df: DataFrame, path_col: str) -> DataFrame:
    """Deduplicate a batch of files by path, keeping the most recently modified row."""
    row_number = F.expr(
        f"row_number() OVER (PARTITION BY {path_col} ORDER BY modified DESC)"
    )
    return (
        files_df.withColumn("delivery", row_number)
        .filter("delivery = 1")
        .drop("delivery")
    )
