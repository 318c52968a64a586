"""Expressions for building and parsing file store paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sonolake.functions.numbers import format_plain_decimal

# File store folders that hold data other than recordings.
ITERATIONS_FOLDER = "/iterations/"
TRAINING_DATA_FOLDER = "/training data/"
UPLOADS_FOLDER = "/training data/uploads/"

# Matches an id in a path: decimal digits without leading zeros.
ID_PATTERN = "(0|[1-9][0-9]*)"


def join_path(folder: Column | str, name: Column | str) -> Column:
    """Join a folder and a name with a slash, or return null if either is null."""
    return F.concat(folder, F.lit("/"), name)


def base_name(path: Column | str) -> Column:
    """Return the path component after the last slash."""
    return F.substring_index(path, "/", -1)


def parent_folder(path: Column | str) -> Column:
    """Return the path up to and including the last slash."""
    return F.left(path, F.length(path) - F.length(base_name(path)))


def suffix(name: Column | str) -> Column:
    """Return the file extension, including the dot.

    The result is empty if the name has no dot, or if its last dot is the first or last character.
    """
    return F.regexp_extract(name, r"(?s).(\.[^.]+)\z", 1)


def is_wav(path: Column | str) -> Column:
    """Check whether the path ends in ``.wav`` (case-insensitive)."""
    return F.substring(path, -4, 4).rlike(r"(?i)\.wav")


def extract_id(path: Column | str, pattern: str) -> Column:
    """Extract the first capture group of ``pattern`` as a bigint; null on no match or overflow."""
    return F.regexp_extract(path, pattern, 1).try_cast("bigint")


def extract_iteration_id(name_pattern: str) -> Column:
    """The id in a ``path`` that is ``/iterations/<id>/`` and a name matching the pattern."""
    return extract_id(
        "path", rf"(?s)\A{ITERATIONS_FOLDER}{ID_PATTERN}/{name_pattern}\z"
    )


def clip_file_name(file_name: Column | str, offset_secs: Column | str) -> Column:
    """Build the name ``<recording>-<offset>.wav``, or return null if the offset is not finite."""
    return F.concat(
        file_name, F.lit("-"), format_plain_decimal(offset_secs), F.lit(".wav")
    )


def sample_file_path() -> Column:
    """Build an example's output path: ``iterations/<id>/Samples/<class>/<clip name>``."""
    return F.expr(
        "concat('iterations/', iteration_id, '/Samples/', class_id, '/', clip_name)"
    )
