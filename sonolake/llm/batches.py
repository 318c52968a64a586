"""Helpers for sending text to Python workers and processing it in size-bounded batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sonolake.llm.frames import (
    repartition_small_input,
    unused_column_name,
    sanitize_text,
)
from sonolake.runtime import ship_package, configure_arrow_batch_size

# Target size of a text batch, which bounds the size of intermediate arrays. A single text larger
# than this is not split.
TEXT_BATCH_BYTES = 1 << 20


def cuts(
    sizes: np.ndarray | pa.Array, target_size: int = TEXT_BATCH_BYTES
) -> list[tuple[int, int]]:
    """Split rows into ``(start, end)`` ranges whose ``sizes`` each sum to about ``target_size``."""
    batch_ids = np.cumsum(np.asarray(sizes), dtype=np.int64) // target_size
    return list(
        pairwise([*np.flatnonzero(np.diff(batch_ids, prepend=-1)).tolist(), len(sizes)])
    )


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int = TEXT_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into non-empty batches with about ``target_bytes`` of ``text`` each."""
    for batch in batches:
        for start, end in cuts(pc.binary_length(batch["text"]), target_bytes):
            yield batch[start:end]


def with_text_columns(
    df: DataFrame,
    text_col: str,
    func: Callable[[pa.Array], list[pa.Array]],
    schema_ddl: str,
) -> DataFrame:
    """Add the columns in ``schema_ddl`` to ``df`` by applying ``func`` to batches of text.

    Existing columns with the same names are replaced. Only the text column is sent to Python.
    """
    ship_package(df.sparkSession)
    configure_arrow_batch_size(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)

    def compute(texts: pa.Array) -> pa.Array:
        parts = [func(texts[start:end]) for start, end in cuts(pc.binary_length(texts))]
        return pa.concat_arrays(
            [pa.StructArray.from_arrays(part, schema.names) for part in parts]
        )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on its result.
    result = F.arrow_udf(compute, schema).asNondeterministic()(sanitize_text(text_col))
    tmp_prefix = unused_column_name(df)
    new_cols = {name: F.col(f"{tmp_prefix}all")[name] for name in schema.names}
    return (
        repartition_small_input(df)
        .withColumn(f"{tmp_prefix}all", result)
        .withColumns(new_cols)
        .drop(f"{tmp_prefix}all")
    )
