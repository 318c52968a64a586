"""User-uploaded clips, stored in one folder per label."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sonolake.functions import paths
from sonolake.functions.paths import UPLOADS_FOLDER


def parse_upload_label(path: Column | str) -> Column:
    """Parse the label id from the first folder under the uploads folder; null if it is invalid."""
    return paths.extract_id(path, rf"\A{UPLOADS_FOLDER}{paths.ID_PATTERN}/")


def list_uploads(files_df: DataFrame) -> DataFrame:
    """Add ``label_id``, ``file_name`` and ``suffix`` columns to the files under the uploads folder.

    ``accepted`` flags the files eligible for training: ``.wav`` files directly in a label's folder.
    """
    is_accepted = f"path <=> concat('{UPLOADS_FOLDER}', label_id, '/', file_name) AND suffix = '.wav'"
    return (
        files_df.withColumns(
            {
                "label_id": parse_upload_label("path"),
                "file_name": paths.base_name("path"),
            }
        )
        .withColumn("suffix", paths.suffix("file_name"))
        .withColumn("accepted", F.expr(is_accepted))
    )
