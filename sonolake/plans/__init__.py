"""Batch jobs.

Each job takes ``(spark, data)``, where ``data`` is a ``Lake`` or a folder of tables, writes its
outputs eagerly, and returns its result as a DataFrame. Jobs that accept an ``iteration_id`` process
that iteration regardless of status, or all iterations queued for the job if it is omitted.
"""

from sonolake.plans.catalog import (
    catalog_store_reconciliation,
    clip_manifest,
    dedupe_recordings,
    dropped_clip_audit,
    external_upload_counts,
    iteration_classes,
    recordings_in_scope,
    scoring_manifest,
    training_class_counts,
    training_manifest,
    upload_listing,
)
from sonolake.plans.detections import (
    approx_label_coverage,
    approx_probability_quantiles,
    daily_detection_activity,
    dedupe_model_outputs,
    detection_events,
    detections_by_station,
    iteration_agreement,
    outputs_versus_labels,
    threshold_sweep,
    top_detections_for_review,
)
from sonolake.plans.dispatch import (
    dispatch_next_iteration,
    drain_iteration_queue,
    next_ready_iteration,
    queue_trained_iterations,
    requeue_stuck_iterations,
)
from sonolake.plans.documents import (
    append_model_outputs,
    load_saved_models,
    pack_score_documents,
    parse_score_documents,
    replace_iteration_outputs,
    score_document_audit,
    tune_class_thresholds,
)
from sonolake.plans.extraction import (
    clip_slices,
    extract_detection_clips,
    extract_project_clips,
)

__all__ = [
    "append_model_outputs",
    "approx_label_coverage",
    "approx_probability_quantiles",
    "catalog_store_reconciliation",
    "clip_manifest",
    "clip_slices",
    "daily_detection_activity",
    "dedupe_model_outputs",
    "dedupe_recordings",
    "detection_events",
    "detections_by_station",
    "dispatch_next_iteration",
    "drain_iteration_queue",
    "dropped_clip_audit",
    "external_upload_counts",
    "extract_detection_clips",
    "extract_project_clips",
    "iteration_agreement",
    "iteration_classes",
    "load_saved_models",
    "next_ready_iteration",
    "outputs_versus_labels",
    "pack_score_documents",
    "parse_score_documents",
    "queue_trained_iterations",
    "recordings_in_scope",
    "replace_iteration_outputs",
    "requeue_stuck_iterations",
    "score_document_audit",
    "scoring_manifest",
    "threshold_sweep",
    "top_detections_for_review",
    "training_class_counts",
    "training_manifest",
    "tune_class_thresholds",
    "upload_listing",
]
