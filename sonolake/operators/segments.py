"""Read recording headers and split recordings into blocks and clips of a few seconds.

These are the only operators that open recordings. They copy bytes without decoding, so expensive
processing runs on small rows that Spark can distribute evenly, regardless of recording length.

``files`` has the ``stored_files`` schema. If it also has a ``location`` column, as in a folder
store, tasks read only the required byte ranges from that location.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sonolake.functions import audio, signals
from sonolake.functions.wav import WavFile, open_wav
from sonolake.operators.scale import (
    SizedDataFrame,
    map_broadcast_chunks,
    repartition_for_join,
    materialize_with_metrics,
    materialize_with_size,
    repartition_small_scan,
    estimate_num_tasks,
)
from sonolake.runtime import Batches, map_batches, configure_arrow_batch_size
from sonolake.schemas import AUDIO_SCHEMA
from sonolake.sources.store import FolderStore, Store
from sonolake.storage import Storage

# Target bytes per input row when splitting a folder store recording for parallel reads.
PART_BYTES = 16 << 20
# Table store recordings are streamed to Python in sequential chunks of this size.
CHUNK_BYTES = 1 << 20
# Span width in clip lengths. Clips that start in the same span are sliced from a single read.
CLIPS_PER_SPAN = 4
# Spans with more clip positions than this are replicated, and the join is salted to limit skew.
PLACES_PER_COPY = 256
# Target clip positions per task, since each task has to sort the spans for its positions.
CLIPS_PER_TASK = 4096
# Maximum spans requested from a recording per row. Each row costs one header read in a folder
# store, or one copy of the recording in a table store.
SPANS_PER_ROW_IN_FOLDER = 256
SPANS_PER_ROW_IN_TABLE = 65_536

_WHOLE_FILE = -1
# Most files start with a standard fmt chunk followed by data, so the 44-byte header is enough.
_HEADER_OR_CONTENT_SQL = """CASE WHEN substr(content, 13, 8) = binary('fmt ') || X'10000000'
    AND substr(content, 37, 4) = binary('data') THEN substr(content, 1, 44) ELSE content END"""
_RESULT_BATCH_BYTES = 8 << 20


def read_headers(files: DataFrame) -> DataFrame:
    """Return each file's ``status`` (unreadable, truncated, empty or ok), format and length."""

    def emit_header(_: dict, wav: WavFile | None) -> Iterator[dict]:
        yield wav._asdict() if wav else {}

    columns = (
        "sample_rate int, channels int, bits int, n_frames bigint, truncated boolean"
    )
    return _map_recordings(
        files, emit_header, columns, needed=_HEADER_OR_CONTENT_SQL
    ).selectExpr(
        "path",
        """CASE WHEN n_frames IS NULL THEN 'unreadable' WHEN truncated THEN 'truncated'
            WHEN n_frames = 0 THEN 'empty' ELSE 'ok' END AS status""",
        "sample_rate",
        "channels",
        "bits",
        "n_frames",
        "n_frames / sample_rate AS seconds",
    )


def read_leading_audio(files: DataFrame, seconds: float) -> DataFrame:
    """Return each readable file's length as ``file_frames`` and first ``seconds`` as ``audio``."""

    def emit_leading_audio(_: dict, wav: WavFile | None) -> Iterator[dict]:
        if wav:
            n_frames = signals.frames_in(seconds, wav.sample_rate)
            yield {"file_frames": wav.n_frames, "audio": wav.audio(0, n_frames)}

    leading_audio = _map_recordings(
        files, emit_leading_audio, f"file_frames bigint, audio {AUDIO_SCHEMA}"
    )
    return repartition_small_scan(leading_audio, files, "path")


def split_blocks(
    files: DataFrame, block_secs: float, *, every_file: bool = False
) -> DataFrame:
    """Split readable files into consecutive blocks; the last may be shorter and is not padded.

    Returns ``path``, ``block_ix``, ``n_frames``, ``is_full``, ``audio`` and ``offset_secs``. With
    ``every_file``, a file without frames produces one empty block and an unreadable file produces
    one row with null ``n_frames``, so a single pass also accounts for all files.
    """

    def emit_blocks(row: dict, wav: WavFile | None) -> Iterator[dict]:
        part = row.get("part", 0)
        n_parts = row.get("n_parts", 1)
        if wav is None:
            yield from [{"block_ix": 0}] if every_file and part == 0 else []
            return
        block_frames = signals.frames_in(block_secs, wav.sample_rate)
        n_blocks = math.ceil(wav.n_frames / block_frames) or int(every_file)
        for ix in range(n_blocks * part // n_parts, n_blocks * (part + 1) // n_parts):
            n_frames = min(block_frames, wav.n_frames - ix * block_frames)
            yield {
                "block_ix": ix,
                "n_frames": n_frames,
                "is_full": n_frames == block_frames,
                "audio": wav.audio(ix * block_frames, (ix + 1) * block_frames),
            }

    columns = f"block_ix bigint, n_frames bigint, is_full boolean, audio {AUDIO_SCHEMA}"
    if _has_location_column(files):
        file_listing, metrics = materialize_with_metrics(
            files.select("path", "location", "size_bytes"),
            bytes="zeroifnull(sum(size_bytes))",
        )
        parts = (
            file_listing.withColumn(
                "n_parts", F.expr(f"size_bytes DIV {PART_BYTES} + 1")
            )
            .withColumn("part", F.expr("explode(sequence(0, n_parts - 1))"))
            .repartition(
                estimate_num_tasks(file_listing, metrics["bytes"]), "path", "part"
            )
        )
        blocks = _map_recordings(
            parts, emit_blocks, columns, passed=["part", "n_parts"]
        )
    else:
        blocks = repartition_small_scan(
            _map_recordings(files, emit_blocks, columns), files, "path", "block_ix"
        )
    return blocks.withColumn("offset_secs", F.col("block_ix") * float(block_secs))


def extract_audio_clips(
    positions: DataFrame, store: Store, clip_secs: float, whole_file_sql: str = "false"
) -> DataFrame:
    """Extract the clip that starts at each distinct position (``source_path``, ``offset_secs``).

    Adds ``status`` (the first match of missing, unreadable, bad_offset and ok), plus
    ``start_frame``, ``n_frames`` and ``audio``, which are null unless the status is ok. A clip is
    truncated at the end of its file, and is empty if it starts exactly there. Positions that match
    the ``whole_file_sql`` predicate get the entire file.

    Each recording is opened once to read the short spans that contain the positions. Each position
    is then joined to its span and its clip is sliced out. Only labelled audio is shuffled, and a
    recording's positions are distributed across the cluster no matter how many there are.
    """
    clamped_offset_sql = (
        "IF(offset_secs > 0 AND offset_secs < double('inf'), offset_secs, 0)"
    )
    span_sql = f"IF({whole_file_sql}, {_WHOLE_FILE}, floor({clamped_offset_sql} / {CLIPS_PER_SPAN * clip_secs}D))"
    positions_with_span = materialize_with_size(
        positions.withColumn("span", F.expr(span_sql))
    )
    spans = positions_with_span.reduced_to(
        positions_with_span.rows.groupBy("source_path", "span").agg(
            F.expr(f"min({clamped_offset_sql}) AS first_secs"),
            F.expr(f"max({clamped_offset_sql}) AS last_secs"),
            F.expr(f"ceil(count(*) / {PLACES_PER_COPY}) AS n_copies"),
        )
    )
    span_audio = map_broadcast_chunks(
        spans, "source_path", lambda chunk: _read_spans(store, chunk, clip_secs)
    )
    replicated_spans = span_audio.selectExpr(
        "* EXCEPT (path, n_copies)",
        "path AS source_path",
        "true AS is_stored",
        "explode(sequence(0, n_copies - 1)) AS copy",
    )
    skewed_spans = spans.for_join.where("n_copies > 1")
    salt = F.pmod(F.xxhash64(*positions.columns), F.expr("coalesce(n_copies, 1)"))
    salted_positions = positions_with_span.rows.join(
        skewed_spans, ["source_path", "span"], "left"
    ).withColumn("copy", salt)
    join_keys = ["source_path", "span", "copy"]
    n_tasks = positions_with_span.n_rows / CLIPS_PER_TASK
    salted_positions, replicated_spans = (
        repartition_for_join(df, n_tasks, *join_keys)
        for df in (salted_positions, replicated_spans)
    )
    joined = salted_positions.join(replicated_spans.hint("merge"), join_keys, "left")
    clips = _slice_spans(joined, clip_secs, whole_file_sql)
    return clips.select(
        *positions.columns, "status", "start_frame", "n_frames", "audio"
    )


def extract_audio_ranges(ranges: DataFrame, store: Store) -> DataFrame:
    """Extract audio for each of the distinct ``ranges`` whose ``source_path`` is in the store.

    A range runs from ``start_secs`` up to ``end_secs`` or the end of the file. ``source_path`` is
    replaced by ``status`` (unreadable, outside or ok), plus ``n_frames`` and ``audio``, which are
    null unless the status is ok.
    """

    def emit_ranges(row: dict, wav: WavFile | None) -> Iterator[dict]:
        for span in sorted(row["spans"], key=lambda span: span["start_secs"]):
            if wav is None:
                yield {**span, "status": "unreadable"}
                continue
            bounds = (span[key] * wav.sample_rate for key in ("start_secs", "end_secs"))
            start, stop = (int(min(max(bound, -1), wav.n_frames)) for bound in bounds)
            if not 0 <= start < stop:
                yield {**span, "status": "outside"}
                continue
            clip = {"n_frames": stop - start, "audio": wav.audio(start, stop)}
            yield {**span, "status": "ok", **clip}

    def extract_chunk(chunk: SizedDataFrame) -> DataFrame:
        files_with_spans = _join_spans_to_files(
            store, chunk, "start_secs", ", ".join(name for name, _ in fields)
        )
        return _map_recordings(
            files_with_spans, emit_ranges, columns, passed=["spans"]
        ).drop("path")

    fields = ranges.drop("source_path").dtypes
    columns = f"{', '.join(map(' '.join, fields))}, status string, n_frames bigint, audio {AUDIO_SCHEMA}"
    return map_broadcast_chunks(
        materialize_with_size(ranges), "source_path", extract_chunk
    )


def _slice_spans(joined: DataFrame, clip_secs: float, whole_file_sql: str) -> DataFrame:
    """Slice each position's clip from its joined span, if there is one."""
    clip_frames = F.when(
        ~F.expr(whole_file_sql),
        audio.seconds_to_frames(clip_secs, F.col("audio.sample_rate")),
    )
    n_frames = F.least(clip_frames, F.expr("file_frames - start_frame"))
    clip = audio.slice_frames(
        F.col("audio"), F.expr("start_frame - first_frame"), n_frames
    )
    is_ok = F.col("status") == "ok"
    return joined.selectExpr(
        "*",
        f"IF({whole_file_sql}, 0, try_cast(offset_secs * audio.sample_rate AS bigint)) AS start",
        """CASE WHEN is_stored IS NULL THEN 'missing' WHEN audio IS NULL THEN 'unreadable'
            WHEN start >= 0 AND start <= file_frames THEN 'ok' ELSE 'bad_offset' END AS status""",
        "CASE WHEN status = 'ok' THEN start END AS start_frame",
    ).withColumns({"n_frames": F.when(is_ok, n_frames), "audio": F.when(is_ok, clip)})


def _read_spans(store: Store, spans: SizedDataFrame, clip_secs: float) -> DataFrame:
    """Read each stored span's ``audio``, from its first clip's start to its last clip's end."""

    def emit_spans(row: dict, wav: WavFile | None) -> Iterator[dict]:
        for span in row["spans"]:
            if wav is None:
                yield span
                continue
            start, stop = 0, wav.n_frames
            if span["span"] != _WHOLE_FILE:
                start = int(min(span["first_secs"] * wav.sample_rate, wav.n_frames))
                last_clip_start = int(
                    min(span["last_secs"] * wav.sample_rate, wav.n_frames)
                )
                stop = last_clip_start + signals.frames_in(clip_secs, wav.sample_rate)
            frame_info = {"first_frame": start, "file_frames": wav.n_frames}
            yield {**span, **frame_info, "audio": wav.audio(start, stop)}

    files_with_spans = _join_spans_to_files(
        store, spans, "span", "span, first_secs, last_secs, n_copies"
    )
    columns = f"span bigint, n_copies bigint, first_frame bigint, file_frames bigint, audio {AUDIO_SCHEMA}"
    return _map_recordings(files_with_spans, emit_spans, columns, passed=["spans"])


def _join_spans_to_files(
    store: Store, spans: SizedDataFrame, position_col: str, fields: str
) -> DataFrame:
    """Join a small set of ``spans`` to stored files, collecting nearby spans' ``fields`` per row."""
    spans_per_row = (
        SPANS_PER_ROW_IN_FOLDER
        if isinstance(store, FolderStore)
        else SPANS_PER_ROW_IN_TABLE
    )
    pages = spans.rows.groupBy(
        F.expr("source_path AS path"),
        F.expr(f"floor({position_col} / {spans_per_row}) AS page"),
    ).agg(F.expr(f"sort_array(collect_list(({fields}))) AS spans"))
    return store.at(spans.reduced_to(pages))


def _has_location_column(files: DataFrame) -> bool:
    return "location" in files.columns


def _map_recordings(
    files: DataFrame,
    emit: Callable[[dict, WavFile | None], Iterator[dict]],
    columns: str,
    passed: Sequence[str] = (),
    needed: str = "content",
) -> DataFrame:
    """Apply ``emit`` to each file and return ``path`` with the ``columns`` it yields.

    ``emit`` receives a row with the ``passed`` columns and the opened file, or None if the file is
    unreadable. It must read sequentially, because a table store streams the ``needed`` part of the
    content to Python in chunks. An I/O error is not treated as corrupt content: it fails the task,
    which is then retried.
    """
    schema = StructType.fromDDL(f"path string, {columns}")
    arrow_schema = to_arrow_schema(schema)
    if _has_location_column(files):
        source, open_files = (
            files.select("path", "location", *passed),
            _open_files_by_location,
        )
    else:
        source, open_files = (
            _split_into_chunks(files, needed, passed),
            _open_chunked_files,
        )

    def open_recordings(batches: Batches) -> Batches:
        results, n_bytes = [], 0
        for row, file in open_files(batches):
            for result in emit(row, open_wav(file, row.get("size"))):
                results.append({"path": row["path"], **result})
                n_bytes += 1024 + (
                    len(result["audio"]["pcm"]) if "audio" in result else 0
                )
                if n_bytes >= _RESULT_BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(results, arrow_schema)
                    results, n_bytes = [], 0
        if results:
            yield pa.RecordBatch.from_pylist(results, arrow_schema)

    configure_arrow_batch_size(files.sparkSession)
    return map_batches(source, open_recordings, schema)


def _open_files_by_location(batches: Batches) -> Iterator[tuple[dict, pa.NativeFile]]:
    """Yield each row with an open handle to the file at its ``location``."""
    storage = Storage()
    for batch in batches:
        for row in batch.to_pylist():
            with storage.open(row["location"]) as file:
                yield row, file


def _split_into_chunks(
    files: DataFrame, needed: str, passed: Sequence[str]
) -> DataFrame:
    """Split each file into ``n_pieces`` consecutive rows; only the first has ``passed`` values."""
    n_chunks_sql = f"greatest(int(ceil(length(content) / {CHUNK_BYTES})), 1)"
    return (
        files.selectExpr(
            "path", "length(content) AS size", f"{needed} AS content", *passed
        )
        .selectExpr("*", f"explode(sequence(0, {n_chunks_sql} - 1)) AS piece")
        .selectExpr(
            "path",
            "size",
            f"{n_chunks_sql} AS n_pieces",
            f"substr(content, piece * {CHUNK_BYTES} + 1, {CHUNK_BYTES}) AS content",
            *(f"IF(piece = 0, {name}, NULL) AS {name}" for name in passed),
        )
    )


def _open_chunked_files(batches: Batches) -> Iterator[tuple[dict, _ChunkedFileReader]]:
    """Yield each file's first row from ``_split_into_chunks`` with a reader over its chunks."""
    chunks = (
        (row, content.as_buffer())
        for batch in batches
        for row, content in zip(
            batch.drop_columns("content").to_pylist(), batch["content"]
        )
    )
    for row, first_chunk in chunks:
        remaining_chunks = (
            content for _, content in islice(chunks, row["n_pieces"] - 1)
        )
        yield row, _ChunkedFileReader(
            chain([first_chunk], remaining_chunks), row["size"]
        )
        for _ in remaining_chunks:
            pass


class _ChunkedFileReader:
    """Forward-only reader over a file's chunks. Bytes before the read position are discarded."""

    def __init__(self, chunks: Iterator[pa.Buffer], size: int) -> None:
        self._pieces, self._size = chunks, size
        self._held, self._start = bytearray(), 0

    def size(self) -> int:
        return self._size

    def read_at(self, n_bytes: int, position: int) -> bytes:
        if position < self._start:
            raise ValueError(
                f"Byte {position} has passed; the file is at byte {self._start}"
            )
        while True:
            n_discarded = min(position - self._start, len(self._held))
            del self._held[:n_discarded]
            self._start += n_discarded
            if len(self._held) >= n_bytes:
                return bytes(memoryview(self._held)[:n_bytes])
            self._held += next(self._pieces)
