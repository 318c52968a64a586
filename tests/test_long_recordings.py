"""Recordings stored in a table are streamed through Python in chunks, regardless of length."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa
import pytest

from sonolake import Lake
from sonolake.operators import segments
from tests import support
from tests.odd_tables import make_stored_file


def test_reader_releases_consumed_chunks():
    reader = segments._ChunkedFileReader(
        (pa.py_buffer(bytes([n]) * 10**5) for n in range(200)), 2 * 10**7
    )
    tracemalloc.start()
    overlapping_reads = reader.read_at(4, 199 * 10**5 - 2), reader.read_at(
        2, 199 * 10**5 - 1
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        overlapping_reads == (bytes([198, 198, 199, 199]), bytes([198, 199]))
        and peak_bytes < 10**6
    )
    with pytest.raises(ValueError, match="has passed"):
        reader.read_at(1, 0)


def test_split_blocks_limits_batch_size(spark, tmp_path, monkeypatch, default_batches):
    recording = make_stored_file(
        "/sea/long.wav", support.make_wav(support.make_tone(90, 400, 16_000), 16_000)
    )
    lake = Lake(spark, support.write_tables(tmp_path, {"stored_files": [recording]}))
    batch_sizes = support.record_batch_sizes(segments, monkeypatch)
    assert segments.split_blocks(lake.read("stored_files"), 4.0).count() == 100
    assert max(batch_sizes) < 6 << 20 < sum(batch_sizes)
