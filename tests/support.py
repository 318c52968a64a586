"""Helpers for building test inputs and comparing results."""

from __future__ import annotations

import math
import os
import struct
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from sonolake import Lake
from sonolake.plain_sql import load_statements
from sonolake.schemas import INPUT_TABLES, schema_of
from sonolake.sinks.commits import CommitLog


class SimulatedCrash(BaseException):
    """Simulates an application crash mid-job; application code never catches it."""


@contextmanager
def stopping_at(
    owner: object, name: str, when: Callable[..., object] = lambda *_: True
):
    """Inject and expect a crash before the first call to ``owner.name`` that matches ``when``."""
    original = getattr(owner, name)

    def crash_or_call(*args, **kwargs):
        if when(*args):
            raise SimulatedCrash
        return original(*args, **kwargs)

    with patch.object(owner, name, crash_or_call), pytest.raises(SimulatedCrash):
        yield


def crash_before_commit(table: str, commits_to_skip: int = 0):
    """Inject and expect a crash after a table's files are written but before they are committed."""
    commit_counter = count()

    def should_crash(log: CommitLog, *_) -> bool:
        return (
            f"/{table}/" in log._file(0).toString()
            and next(commit_counter) == commits_to_skip
        )

    return stopping_at(CommitLog, "_create", should_crash)


def fail_first_task_attempts(monkeypatch) -> None:
    """Fail the first attempt of every ``mapInArrow`` task after it has produced all its output."""
    map_in_arrow = ClassicDataFrame.mapInArrow

    def map_with_failures(df, func, schema):
        def process_then_fail(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("made up for the test")

        return map_in_arrow(df, process_then_fail, schema)

    monkeypatch.setattr(ClassicDataFrame, "mapInArrow", map_with_failures)


def get_test_data_folder(name: str) -> Path:
    """Return the path of a dataset directory under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return Path(os.environ["TEST_DATA_DIR"]) / name


def add_rows(folder: Path, table: str, rows: Iterable[Sequence]) -> None:
    """Append rows to a table as a single Parquet file."""
    schema = to_arrow_schema(schema_of(table))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    (folder / f"{table}.parquet").mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table, folder / f"{table}.parquet" / f"{uuid.uuid4().hex}.parquet"
    )


def write_tables(folder: Path, tables: Mapping[str, Sequence[Sequence]]) -> Path:
    """Write all input tables, leaving those missing from ``tables`` empty."""
    for table in INPUT_TABLES:
        add_rows(folder, table, tables.get(table, []))
    return folder


def output_folder(lake: Lake) -> Path:
    return Path(lake.output.removeprefix("file:"))


def is_valid_filesystem_path(path: str) -> bool:
    """Return whether the file name fits the 255-byte filesystem limit."""
    return len(Path(path).name.encode()) < 256


def make_riff_chunk(chunk_id: bytes, body: bytes) -> bytes:
    return chunk_id + struct.pack("<I", len(body)) + body + b"\0" * (len(body) % 2)


def make_wav(
    frames, sample_rate: int, bits: int = 16, *, coding: int = 1, before=b"", after=b""
) -> bytes:
    """Encode samples in [-1, 1] as WAV, with optional chunks before and after the data chunk."""
    frames = np.asarray(frames, dtype=float)
    channels = frames.shape[1] if frames.ndim == 2 else 1
    sample_width = bits // 8
    quantized = np.rint(frames.ravel() * (2 ** (bits - 1) - 1)) + (
        128 if bits == 8 else 0
    )
    data = (
        quantized.astype("<i4")
        .view(np.uint8)
        .reshape(-1, 4)[:, :sample_width]
        .tobytes()
    )
    frame_bytes = channels * sample_width
    fmt_body = struct.pack(
        "<HHIIHH",
        coding,
        channels,
        sample_rate,
        sample_rate * frame_bytes,
        frame_bytes,
        bits,
    )
    return make_riff_chunk(
        b"RIFF",
        b"WAVE"
        + make_riff_chunk(b"fmt ", fmt_body)
        + before
        + make_riff_chunk(b"data", data)
        + after,
    )


def make_tone(
    frequency_hz: float, seconds: float, sample_rate: int, amplitude: float = 0.4
) -> np.ndarray:
    return amplitude * np.sin(
        2 * np.pi * frequency_hz * np.arange(int(seconds * sample_rate)) / sample_rate
    )


def run_sql(tables_dir: Path, job: str) -> pa.Table:
    """Run a job's reference SQL in DuckDB and return the result."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            connection.from_arrow(pq.read_table(tables_dir / f"{name}.parquet")).create(
                name
            )
        return connection.sql(load_statements()[job]).to_arrow_table()


@contextmanager
def configured(spark: SparkSession, conf: Mapping[str, str]):
    """Set Spark config options for the duration of the block and unset them on exit."""
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in conf:
            spark.conf.unset(key)


def get_appended_outputs(lake: Lake) -> DataFrame:
    """Return the rows appended to ``model_outputs``, excluding the source rows."""
    return lake.read("model_outputs").exceptAll(lake.source("model_outputs"))


def get_iteration_statuses(lake: Lake) -> dict[int, str]:
    return dict(collect_tuples(lake.read("model_iterations").select("id", "status")))


def collect_tuples(result: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return [tuple(row) for row in result]


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that rows match in any order, including duplicates, with floats within tolerance."""
    actual, expected = (
        sorted(collect_tuples(rows), key=_row_sort_key) for rows in (actual, expected)
    )
    for left, right in zip(actual, expected):
        assert len(left) == len(right)
        assert left == right or all(
            _is_close(a, b, tolerance) for a, b in zip(left, right)
        ), f"got {left}, expected {right} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(expected), (
        actual[len(expected) :][:3],
        expected[len(actual) :][:3],
    )


def _row_sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    floats = [(math.isnan(x), x if x == x else 0) for x in row if isinstance(x, float)]
    return non_floats, floats


def _is_close(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-12, abs_tol=tolerance) or (
            a != a and b != b
        )
    return a == b


def record_batch_sizes(module, monkeypatch) -> list[int]:
    """Spy on ``module.map_batches`` and return a list that collects input batch sizes in bytes."""
    map_batches, sizes = module.map_batches, []

    def measure_batches(batches):
        return (pa.record_batch({"n_bytes": [batch.nbytes]}) for batch in batches)

    def map_batches_spy(df, *args):
        sizes.extend(
            n for (n,) in df.mapInArrow(measure_batches, "n_bytes long").collect()
        )
        return map_batches(df, *args)

    monkeypatch.setattr(module, "map_batches", map_batches_spy)
    return sizes
