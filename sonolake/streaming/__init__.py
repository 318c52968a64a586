"""Streaming jobs. They share the batch jobs' interface and resume from their last checkpoint."""

from sonolake.streaming.files import (
    stream_evaluation_reports,
    stream_publish_scores,
    stream_score_recordings,
)
from sonolake.streaming.labels import stream_extract_clips, stream_labeling_activity
from sonolake.streaming.results import stream_detection_totals

__all__ = [
    "stream_detection_totals",
    "stream_evaluation_reports",
    "stream_extract_clips",
    "stream_labeling_activity",
    "stream_publish_scores",
    "stream_score_recordings",
]
