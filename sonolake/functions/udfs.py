"""Helpers for wrapping vectorized audio functions as Arrow UDFs."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from sonolake.functions.signals import Audio
from sonolake.runtime import ship_package, configure_arrow_batch_size

# Target sum of sample rates across the clips in a stack, chosen so that intermediate arrays fit in
# the CPU cache.
STACK_RATE = 4_000

_FORMAT_FIELDS = ("sample_rate", "channels", "bits")


def stacked_udf(
    func: Callable[[Audio], dict], schema: str, rows_per_result: int = 256
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that maps audio to a struct of type ``schema``, propagating nulls.

    ``func`` receives a stack of clips with the same format and length. For each field it returns
    either an array with one row per clip or a scalar shared by all. Output can be much larger than
    input, so batches returned to Spark are capped at ``rows_per_result`` rows.
    """
    spark = SparkSession.active()
    ship_package(spark)
    configure_arrow_batch_size(spark)
    spark_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(spark_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), rows_per_result):
                audio = batch.slice(start, rows_per_result)
                results = [pa.nulls(1, arrow_type)]
                take_indices = np.zeros(len(audio), np.int64)
                for indices, stack in iter_audio_stacks(audio):
                    take_indices[indices] = sum(map(len, results)) + np.arange(
                        len(indices)
                    )
                    results.append(
                        to_arrow_array(func(stack), arrow_type, len(indices))
                    )
                yield pa.concat_arrays(results).take(take_indices)

    apply.__name__ = func.__name__
    return F.arrow_udf(apply, spark_type)


def to_byte_matrix(values: pa.BinaryArray) -> np.ndarray:
    """Return a zero-copy view of equal-length, non-null binary values as rows of bytes."""
    _, offsets, data = values.buffers()
    start, end = np.frombuffer(offsets, np.int32)[
        [values.offset, values.offset + len(values)]
    ]
    flat_bytes = np.frombuffer(data or b"", np.uint8)[start:end]
    return flat_bytes.reshape(len(values), len(flat_bytes) // len(values))


def to_arrow_array(values: object, dtype: pa.DataType, n_rows: int) -> pa.Array:
    """Convert a NumPy array, a scalar to repeat, or a dict of these to an Arrow array."""
    if pa.types.is_struct(dtype):
        fields = [
            to_arrow_array(values.get(field.name), field.type, n_rows)
            for field in dtype
        ]
        return pa.StructArray.from_arrays(fields, fields=list(dtype))
    if not isinstance(values, np.ndarray):
        return pa.repeat(pa.scalar(values, dtype), n_rows)
    if values.ndim == 1:
        return pa.array(values, dtype)
    offsets = np.arange(n_rows + 1, dtype=np.int32) * values[0].size
    if pa.types.is_list(dtype):
        return pa.ListArray.from_arrays(
            offsets, pa.array(values.ravel(), dtype.value_type), dtype
        )
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(values.ravel()),
    ]
    return pa.Array.from_buffers(dtype, n_rows, buffers)


def iter_audio_stacks(audio: pa.StructArray) -> Iterator[tuple[np.ndarray, Audio]]:
    """Group non-null clips by format and length, yielding ``(row indices, stack)`` pairs."""
    valid_indices = np.flatnonzero(audio.is_valid())
    values = audio.drop_null()
    columns = [
        *map(values.field, _FORMAT_FIELDS),
        pc.binary_length(values.field("pcm")),
    ]
    group_keys, group_ids = np.unique(
        np.column_stack(columns), axis=0, return_inverse=True
    )
    for group_id, format_values in enumerate(group_keys[:, :-1].tolist()):
        group_indices = np.flatnonzero(group_ids == group_id)
        fmt = dict(zip(_FORMAT_FIELDS, format_values, strict=True))
        n_stacks = math.ceil(
            len(group_indices) * min(fmt["sample_rate"] / STACK_RATE, 1)
        )
        for indices in np.array_split(group_indices, n_stacks):
            yield valid_indices[indices], {
                **fmt,
                "pcm": to_byte_matrix(values.field("pcm").take(indices)),
            }
