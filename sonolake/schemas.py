"""Explicit schemas for every table that the jobs read or write. Schemas are never inferred."""

from __future__ import annotations

from functools import cache

from pyspark.sql.types import StructType

# An audio segment: its format and interleaved little-endian integer PCM samples, as in a WAV file.
AUDIO_SCHEMA = "struct<sample_rate: int, channels: int, bits: int, pcm: binary>"

LABEL_TABLES = {
    "projects": "id bigint, name string",
    "monitoring_stations": "id bigint, project_id bigint",
    "equipment": "serial_number string, station_id bigint",
    "audio_files": "path string, name string, sn string",
    "labeled_clips": """file_name string, offset_secs double, label_id bigint,
        sub_label_id bigint, user_id bigint, certain boolean, notes string,
        modified timestamp_ntz""",
    "sound_labels": "id bigint, name string",
    "annotators": "id bigint, name string",
    "ml_models": "id bigint, project_id bigint",
    "model_iterations": """id bigint, model_id bigint, updated timestamp_ntz, description string,
        status string, accuracy double""",
    "model_labels": "iteration_id bigint, label_id bigint, combine_with_id bigint",
}

INPUT_TABLES = {
    **LABEL_TABLES,
    "model_outputs": """iteration_id bigint, file_name string, offset_secs double, duration double,
        label_id bigint, probability float""",
    "stored_files": "path string, modified timestamp_ntz, size_bytes bigint, content binary",
}

_CLAIM_SCHEMA = """dispatch_id string, turn int, iteration_id bigint, job string, queued timestamp_ntz,
    started timestamp_ntz"""
_MISCLASSIFIED_CLIP_SCHEMA = """iteration_id bigint, file_name string, offset_secs double,
    should_be_id bigint, came_out_id bigint"""
_EXAMPLE_SCHEMA = """iteration_id bigint, class_id bigint, clip_name string, source string,
    source_path string, file_name string, offset_secs double"""
_EXAMPLE_AUDIO_SCHEMA = (
    f"{_EXAMPLE_SCHEMA}, subset string, n_frames bigint, audio {AUDIO_SCHEMA}"
)

OUTPUT_TABLES = {
    "audio_blocks": f"""path string, block_ix bigint, offset_secs double, n_frames bigint,
        rms double, audio {AUDIO_SCHEMA}""",
    "block_scores": """iteration_id bigint, file_name string, offset_secs double, label_id bigint,
        probability float, scored boolean, model_hash bigint""",
    "clip_failures": """project_id bigint, path string, file_name string, offset_secs double,
        label_id bigint, status string""",
    "clip_files": "output_file string, source_path string, n_frames bigint, rms double",
    "clip_slices": f"""full_path string, offset_secs double, start_frame bigint, n_frames bigint,
        rms double, first_sample double, audio {AUDIO_SCHEMA}""",
    "detection_clips": """iteration_id bigint, file_name string, label_id bigint, start_secs double,
        end_secs double, status string, output_file string, n_frames bigint, rms double""",
    "detection_totals": """iteration_id bigint, label_id bigint, n_rows bigint,
        n_detections bigint, max_probability float""",
    "dispatch_turns": f"{_CLAIM_SCHEMA}, ended timestamp_ntz, status string, n_items bigint, error string",
    "drain_claims": _CLAIM_SCHEMA,
    "dropped_clips": f"{LABEL_TABLES['labeled_clips']}, reason string",
    "evaluation_reports": """report_path string, iteration_id bigint, modified timestamp_ntz,
        n_errors bigint, accuracy double""",
    "fixed_length_uploads": f"""path string, label_id bigint, n_frames_in bigint,
        n_frames_out bigint, action string, rms double, first_sample double, audio {AUDIO_SCHEMA}""",
    "labeling_activity": """project_id bigint, label_id bigint, labeled_on date, n_clips bigint,
        n_certain bigint""",
    "malformed_score_documents": """path string, iteration_id bigint, file_name string,
        content binary""",
    "mel_spectrograms": """path string, block_ix bigint, mean_db array<double>,
        max_db array<double>, spectrogram binary""",
    "mono_signals": f"""path string, block_ix bigint, channels int, n_frames bigint, rms double,
        peak double, audio {AUDIO_SCHEMA}""",
    "predictions": f"{_EXAMPLE_SCHEMA}, subset string, came_out_id bigint",
    "quarantined_outputs": INPUT_TABLES["model_outputs"],
    "recording_headers": """path string, status string, sample_rate int, channels int, bits int,
        n_frames bigint, seconds double""",
    "rejected_exports": INPUT_TABLES["model_outputs"],
    "resampled_blocks": """path string, block_ix bigint, n_in bigint, n_out bigint, band_rms double,
        image_share double, samples binary""",
    "saved_model_errors": _MISCLASSIFIED_CLIP_SCHEMA,
    "scoring_file_status": """iteration_id bigint, file_name string, status string,
        n_blocks bigint, n_full_blocks bigint, error string""",
    "training_errors": _MISCLASSIFIED_CLIP_SCHEMA,
    "training_examples": f"{_EXAMPLE_AUDIO_SCHEMA}, rms double",
    "training_failures": f"{_EXAMPLE_SCHEMA}, status string",
    "training_features": f"{_EXAMPLE_SCHEMA}, subset string, sample_rate int, levels array<double>",
    "training_losses": """iteration_id bigint, epoch int, n_examples bigint, n_classes int,
        train_loss double, test_loss double""",
    "training_split": _EXAMPLE_AUDIO_SCHEMA,
    "undated_recordings": "file_name string",
    "unfinished_runs": "iteration_id bigint, model_hash bigint, clip_secs double",
    "unknown_statuses": "id bigint, status string",
    "unusable_reports": "report_path string, iteration_id bigint, mistakes bigint, total bigint",
}

# Stored alongside ``model_outputs`` to track which source scores were published for each recording.
RECEIPT_TABLES = {
    "output_receipts": "iteration_id bigint, file_name string, source_hash bigint"
}

# Tables of long float32 sequences that do not compress any further.
FLOAT_TABLES = ("resampled_blocks",)
# Tables with large, compressible values. Their rows are written without a shuffle.
LARGE_ROW_TABLES = ("mel_spectrograms", "training_examples", "training_split")
# Columns that each table is partitioned by on disk.
PARTITION_COLUMNS = {
    "training_examples": ("iteration_id", "class_id"),
    "training_features": ("iteration_id", "class_id"),
    "training_split": ("iteration_id", "subset", "class_id"),
}
# Tables sorted within each file, which enables data skipping on read without a shuffle on write.
SORT_COLUMNS = {
    "block_scores": ("iteration_id", "file_name"),
    "model_outputs": ("iteration_id",),
}


@cache
def schema_of(table: str) -> StructType:
    """Return the declared schema of an input or output table."""
    return StructType.fromDDL((INPUT_TABLES | OUTPUT_TABLES | RECEIPT_TABLES)[table])
