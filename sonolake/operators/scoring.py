"""Score recordings with saved models to produce class probabilities and detections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sonolake.functions import audio
from sonolake.models.classifier import Classifier
from sonolake.operators.scale import SizedDataFrame, skew_safe_join
from sonolake.operators.segments import split_blocks
from sonolake.settings import Settings

RECORDING_KEY = ["iteration_id", "file_name"]

# Reasons a recording produces no scores, as (status, condition, message). The first match wins.
_FILE_STATUS_RULES = (
    ("no_model", "model_hash IS NULL", "The iteration has no usable saved model"),
    ("no_path", "full_path IS NULL", "The catalog names no folder for the recording"),
    ("missing", "is_stored IS NULL", "The recording is not in the file store"),
    ("unreadable", "n_blocks IS NULL", "The file is not an integer PCM WAV file"),
    ("empty", "n_blocks = 0", "The recording has no frames"),
    ("too_short", "n_full_blocks = 0", "The recording is shorter than one block"),
)


def extract_block_features(
    files: DataFrame, classifier: Classifier, clip_secs: float
) -> DataFrame:
    """Extract the classifier's input features for each block, or null for a partial last block.

    Every file produces at least one row, as with ``split_blocks(every_file=True)``.
    """
    features = classifier.features(
        F.expr("CASE WHEN is_full THEN audio END"), clip_secs
    )
    return split_blocks(files, clip_secs, every_file=True).select(
        F.col("path").alias("full_path"),
        "offset_secs",
        "n_frames",
        "is_full",
        features[classifier.input_column].alias(classifier.input_column),
    )


def classify_blocks(
    recordings: SizedDataFrame,
    blocks: DataFrame,
    models: DataFrame,
    classifier: Classifier,
) -> DataFrame:
    """Predict ``classes`` and ``probabilities`` for every block of ``recordings``.

    Features are computed once per recording and shared by all iterations that score it.
    """
    return classifier.classify(
        skew_safe_join(blocks, recordings, ["full_path"]).drop("full_path"), models
    )


def explode_class_scores(classified: DataFrame) -> DataFrame:
    """Explode blocks into the ``block_scores`` schema. Partial blocks score 0 for every class."""
    blocks = classified.filter("n_frames > 0")
    return blocks.selectExpr(
        "*", "posexplode_outer(classes) AS (ix, label_id)"
    ).selectExpr(
        "iteration_id",
        "file_name",
        "offset_secs",
        "label_id",
        "float(IF(is_full, probabilities[ix], 0)) AS probability",
        "is_full AS scored",
        "model_hash",
    )


def with_best_class(classified: DataFrame, output_col: str) -> DataFrame:
    """Keep the top class as ``output_col``, with its ``probability``; ties go to the first."""
    max_probability_sql = "array_max(probabilities)"
    return classified.selectExpr(
        "* EXCEPT (classes, probabilities)",
        f"element_at(classes, int(array_position(probabilities, {max_probability_sql}))) AS {output_col}",
        f"float({max_probability_sql}) AS probability",
    )


def is_detected(threshold: float) -> Column:
    """Test whether ``probability`` meets the threshold, excluding NaN (which Spark ranks highest)."""
    return (F.col("probability") >= threshold) & ~F.isnan("probability")


def to_model_outputs(
    scores: DataFrame, settings: Settings, *extra_cols: str
) -> DataFrame:
    """Return scores that meet the threshold in the ``model_outputs`` schema, plus ``extra_cols``."""
    duration = F.lit(float(settings.clip_secs)).alias("duration")
    return scores.filter(is_detected(settings.threshold)).select(
        "iteration_id",
        "file_name",
        "offset_secs",
        duration,
        "label_id",
        "probability",
        *extra_cols,
    )


def build_receipts(sources: DataFrame, hash_col: str, settings: Settings) -> DataFrame:
    """Build the idempotency keys that detect repeat publication of a recording's results.

    ``hash_col`` names the column holding the hash of the model or the score document.
    """
    setting_literals = (
        F.lit(float(value)) for value in (settings.clip_secs, settings.threshold)
    )
    fingerprint = F.xxhash64("file_name", hash_col, *setting_literals).alias(
        "source_hash"
    )
    return sources.select(*RECORDING_KEY, fingerprint).distinct()


def get_extents_from_blocks(classified: DataFrame) -> DataFrame:
    """Count ``n_blocks`` and ``n_full_blocks`` per recording; both are null if it is unreadable."""
    return classified.groupBy(RECORDING_KEY).agg(
        F.expr("sum(int(n_frames > 0)) AS n_blocks"),
        F.expr("sum(int(is_full)) AS n_full_blocks"),
    )


def get_extents_from_headers(headers: DataFrame, clip_secs: float) -> DataFrame:
    """Return each file's ``n_blocks``, ``n_full_blocks`` and ``seconds``; null if unreadable."""
    fractional_blocks = F.col("n_frames") / audio.seconds_to_frames(
        clip_secs, F.col("sample_rate")
    )
    return headers.select(
        F.col("path").alias("full_path"),
        F.ceil(fractional_blocks).alias("n_blocks"),
        F.floor(fractional_blocks).alias("n_full_blocks"),
        "seconds",
    )


def get_file_status(
    recordings: DataFrame,
    extents: DataFrame,
    models: DataFrame,
    *,
    only_stored: bool = False,
) -> DataFrame:
    """Return the scoring status and error for each recording in a run, so none is silently dropped.

    ``extents`` is derived from either the blocks or the headers of the stored files.
    """
    join_keys = [column for column in recordings.columns if column in extents.columns]
    status_cases = " ".join(
        f"WHEN {condition} THEN '{status}'"
        for status, condition, _ in _FILE_STATUS_RULES
    )
    error_cases = " ".join(
        f"WHEN {condition} THEN '{message}'"
        for _, condition, message in _FILE_STATUS_RULES
    )
    return (
        recordings.join(
            models.select("iteration_id", "model_hash"), "iteration_id", "left"
        )
        .join(
            extents.selectExpr("*", "true AS is_stored"),
            join_keys,
            "inner" if only_stored else "left",
        )
        .selectExpr(
            *RECORDING_KEY,
            f"CASE {status_cases} ELSE 'ok' END AS status",
            "IF(status IN ('too_short', 'ok'), n_blocks, 0) AS n_blocks",
            "IF(status = 'ok', n_full_blocks, 0) AS n_full_blocks",
            f"CASE {error_cases} END AS error",
        )
    )
