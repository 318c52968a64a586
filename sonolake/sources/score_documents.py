"""Parse score documents: nested JSON files holding one recording's scores before thresholding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sonolake.functions import paths
from sonolake.functions.text import parse_json_strict, decode_utf8
from sonolake.operators.scale import repartition_small_scan

SCORE_SCHEMA = "struct<label_id: bigint, probability: double>"
DOCUMENT_SCHEMA = f"array<struct<offset: double, scores: array<{SCORE_SCHEMA}>>>"

_DOCUMENT_NAME_PATTERN = r"scores/(.+)\.json"
# Predicate for a valid score entry in a block. A quoted label id parses as null.
_IS_VALID_SCORE = """entry.label_id IS NOT NULL
    AND abs(entry.probability) < double('inf') AND abs(block.offset) < double('inf')"""


def is_score_document() -> Column:
    """Whether a stored file is ``/iterations/<id>/scores/<file name>.json``."""
    return (
        F.col("path").startswith(paths.ITERATIONS_FOLDER)
        & paths.extract_iteration_id(_DOCUMENT_NAME_PATTERN).isNotNull()
    )


def read_documents(files: DataFrame, iterations: DataFrame | None = None) -> DataFrame:
    """Parse each score document into a row with its keys, a ``well_formed`` flag and ``blocks``.

    Malformed documents yield no partial results: ``blocks`` is null and the raw ``content`` is
    kept for quarantine. If ``iterations`` is given, only their documents are parsed.
    """
    documents = files.filter(is_score_document()).select(
        "path",
        "modified",
        paths.extract_iteration_id(_DOCUMENT_NAME_PATTERN).alias("iteration_id"),
        F.regexp_extract("path", rf"(?s)/{_DOCUMENT_NAME_PATTERN}\z", 1).alias(
            "file_name"
        ),
        "content",
    )
    if iterations is not None:
        documents = documents.join(iterations, "iteration_id", "left_semi")
    is_array_of_objects = F.expr(
        "(complete AND forall(value, block -> block IS NOT NULL)) IS TRUE"
    )
    has_null_scores = F.expr("exists(value, block -> block.scores IS NULL)")
    blocks = F.when(has_null_scores, _parse_entry_by_entry()).otherwise(F.col("value"))
    return (
        repartition_small_scan(documents, files, "path")
        .select("*", parse_json_strict(decode_utf8("content"), DOCUMENT_SCHEMA))
        .withColumns({"well_formed": is_array_of_objects, "blocks": blocks})
        .selectExpr(
            "path",
            "modified",
            "iteration_id",
            "file_name",
            "well_formed",
            "xxhash64(content) AS content_hash",
            "CASE WHEN well_formed THEN blocks END AS blocks",
            "CASE WHEN NOT well_formed THEN content END AS content",
        )
    )


def flatten_scores(documents: DataFrame) -> DataFrame:
    """Explode to one row per score, dropping entries with a quoted label id or non-finite value."""
    return (
        documents.selectExpr(
            "iteration_id", "file_name", "explode_outer(blocks) AS block"
        )
        .selectExpr("*", "explode_outer(block.scores) AS entry")
        .filter(_IS_VALID_SCORE)
        .selectExpr(
            "iteration_id",
            "file_name",
            "block.offset AS offset_secs",
            "entry.label_id",
            "float(entry.probability) AS probability",
        )
    )


def audit_documents(documents: DataFrame) -> DataFrame:
    """Report each document's ``state`` (malformed, empty or ok) and valid/skipped entry counts."""

    def sum_over_blocks(block_expr: str) -> str:
        return f"zeroifnull(aggregate(blocks, 0L, (n, block) -> n + {block_expr}))"

    n_entries = "zeroifnull(array_size(block.scores))"
    n_scores = (
        f"zeroifnull(array_size(filter(block.scores, entry -> {_IS_VALID_SCORE})))"
    )
    return documents.selectExpr(
        "* EXCEPT (blocks, content_hash)",
        "CASE WHEN NOT well_formed THEN 'malformed' WHEN size(blocks) = 0 THEN 'empty' ELSE 'ok' "
        "END AS state",
        f"{sum_over_blocks('1')} AS n_blocks",
        f"{sum_over_blocks(n_scores)} AS n_scores",
        f"{sum_over_blocks(n_entries)} - n_scores AS n_skipped",
        f"{sum_over_blocks(f'int({n_scores} = 0)')} AS n_unscored_blocks",
    )


def _parse_entry_by_entry() -> Column:
    """Parse entries individually, a slower fallback for when a non-object entry nulls its array."""
    raw_schema = "array<struct<offset: double, scores: array<string>>>"
    # Blank all strings except keys: read as text, a quoted object would be parsed as a real one.
    string_body = r'(?:[^"\\]++|\\.)*+'
    string_pattern = rf'("{string_body}"\s*+:)|("){string_body}(")'
    return F.transform(
        F.from_json(
            F.regexp_replace(decode_utf8("content"), string_pattern, "$1$2$3"),
            raw_schema,
        ),
        lambda block: block.withField(
            "scores",
            F.transform(
                block["scores"], lambda entry: F.from_json(entry, SCORE_SCHEMA)
            ),
        ),
    )
