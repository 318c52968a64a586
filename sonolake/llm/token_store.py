"""Store a corpus as a flat array of token ids with Elias-Fano encoded document boundaries.

The array is split into shard files at document boundaries. All numbers are little-endian::

    header       48 bytes, see ``_HEADER``
    token ids    16 or 32 bits each; can be memory-mapped directly
    boundaries   Elias-Fano: each document's token offset, followed by the end offset of the last
    doc ids      Elias-Fano: each document's id minus the first id

A 1,000-token document therefore needs about 12 bits for its boundary instead of 64. The Parquet
table ``manifest`` lists the shards and their global token offsets. It is written last and acts as
the commit marker: a store without a manifest is treated as nonexistent.
"""

from __future__ import annotations

import struct
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sonolake.llm.batches import cuts, rebatch_by_bytes
from sonolake.llm.elias_fano import EliasFano
from sonolake.llm.frames import select_id_and_text, with_running_totals
from sonolake.llm.tokenizing import get_encoder
from sonolake.llm.words import RaggedArray, sizes_to_bounds
from sonolake.operators.scale import round_up_to_core_multiple, materialize
from sonolake.runtime import Batches, map_batches
from sonolake.storage import Storage, resolve_hadoop_path, qualify_location

MAGIC = b"TOKENEF1"
# Fields: magic, token count, first doc id, bytes per token id, number of leading documents with a
# null id, and the byte sizes of the boundaries and doc ids sections.
_HEADER = struct.Struct("<8sQqIIQQ")
MANIFEST_SCHEMA = "shard string, n_docs long, n_tokens long, index_bytes long, min_id long, max_id long"
SHARDS_PER_READER = 4
READ_BATCH_TOKENS = 1 << 21


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    *,
    shard_tokens: int = 1 << 24,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and write the tokens in ascending document id order.

    Returns the manifest. ``folder`` must be shared by all executors and must not already contain a
    store. Task retries are idempotent, and each file is written atomically.

    A null or empty text is stored as just ``end_id``, and long texts are never truncated. Duplicate
    rows are kept. Rows with a null id sort first, and ties are broken by a hash of the text. Other
    columns are ignored, and an empty input produces a store with no shards.
    """
    spark = docs.sparkSession
    folder = qualify_location(spark, folder)
    filesystem, manifest_path = resolve_hadoop_path(spark, f"{folder}/manifest")
    if filesystem.exists(manifest_path):
        raise FileExistsError(f"{folder} holds a token store already")
    tokenizer = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    sorted_docs = select_id_and_text(docs, id_col, text_col).orderBy(
        "doc_id", F.xxhash64("text")
    )
    write_partition = partial(_write_shards, folder, tokenizer, end_id, shard_tokens)
    shards = materialize(map_batches(sorted_docs, write_partition, MANIFEST_SCHEMA))
    manifest = with_running_totals(shards, ["shard"], stop=F.col("n_tokens"))
    manifest.selectExpr("* EXCEPT (stop)", "stop - n_tokens AS start").write.parquet(
        str(manifest_path)
    )
    return spark.read.parquet(str(manifest_path))


def read_token_store(
    spark: SparkSession,
    folder: str,
    *,
    between: tuple[int, int] | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read ``(doc_id, start, n_tokens, ids)`` for each stored document.

    ``between`` limits the read to an inclusive range of document ids; only their tokens are fetched.
    ``start`` is the document's global token offset. ``ids`` is an array or, if ``packed`` is set, a
    binary value of unsigned 32-bit little-endian integers.
    """
    folder = qualify_location(spark, folder)
    shards = spark.read.parquet(f"{folder}/manifest")
    if between:
        shards = shards.filter(
            (F.col("max_id") >= between[0]) & (F.col("min_id") <= between[1])
        )
    n_tasks = round_up_to_core_multiple(shards, shards.count() / SHARDS_PER_READER)
    partitioned_shards = shards.select("shard", "start").repartition(n_tasks)
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    return map_batches(
        partitioned_shards, partial(_read_shards, folder, between, packed), schema
    )


class ShardReader:
    """Provides random access to the documents in an open shard file, e.g. for a training loader."""

    def __init__(self, file: pa.NativeFile) -> None:
        header = _HEADER.unpack(file.read_at(_HEADER.size, 0).ljust(_HEADER.size))
        (
            magic,
            n_tokens,
            self._first_id,
            self._id_bytes,
            self._n_unnamed,
            *index_sizes,
        ) = header
        index_start = _HEADER.size + n_tokens * self._id_bytes
        if magic != MAGIC or file.size() != index_start + sum(index_sizes):
            raise ValueError("Not a complete token shard")
        index = file.read_at(sum(index_sizes), index_start)
        self._file = file
        self.boundaries = EliasFano.from_bytes(index[: index_sizes[0]])
        self._doc_ids = EliasFano.from_bytes(index[index_sizes[0] :])

    def __len__(self) -> int:
        return len(self.boundaries) - 1

    def find(self, min_id: int, max_id: int) -> tuple[int, int]:
        """Return the half-open index range of the documents with ``min_id <= doc_id <= max_id``."""
        start = bisect_left(self._doc_ids, min_id - self._first_id)
        end = bisect_right(self._doc_ids, max_id - self._first_id, start)
        return self._n_unnamed + start, self._n_unnamed + end

    def doc_ids(self, start: int, end: int) -> pa.Array:
        non_null_indices = np.arange(max(start, self._n_unnamed), end) - self._n_unnamed
        ids = self._doc_ids.take(non_null_indices).view(np.int64) + self._first_id
        return pa.concat_arrays(
            [pa.nulls(end - start - len(ids), pa.int64()), pa.array(ids)]
        )

    def tokens(self, start: int, end: int) -> RaggedArray:
        bounds = self.boundaries.take(np.arange(start, end + 1)).view(np.int64)
        start_byte, end_byte = (
            _HEADER.size + int(bound) * self._id_bytes for bound in bounds[[0, -1]]
        )
        token_ids = np.frombuffer(
            self._file.read_at(end_byte - start_byte, start_byte), f"<u{self._id_bytes}"
        )
        return RaggedArray(token_ids, bounds - bounds[0])


def _write_shards(
    folder: str, tokenizer: Broadcast, end_id: int, shard_tokens: int, batches: Batches
) -> Batches:
    storage = Storage()
    partition_id = TaskContext.get().partitionId()
    for shard_number, chunks in enumerate(
        _encode_shards(tokenizer, end_id, shard_tokens, batches)
    ):
        doc_ids, sizes, token_ids = zip(*chunks, strict=True)
        doc_ids, bounds = pa.concat_arrays(doc_ids), sizes_to_bounds(
            np.concatenate(sizes)
        )
        non_null_ids = doc_ids.drop_null().to_numpy()
        min_id, max_id = (
            non_null_ids[[0, -1]].tolist() if len(non_null_ids) else (None, None)
        )
        index = [
            EliasFano.encode(values).to_bytes()
            for values in (bounds, non_null_ids - non_null_ids[:1])
        ]
        header = (
            bounds[-1],
            min_id or 0,
            token_ids[0].itemsize,
            doc_ids.null_count,
            *map(len, index),
        )
        filename = f"shard-{partition_id:07d}-{shard_number:05d}.bin"
        storage.write(
            folder,
            filename,
            b"".join((_HEADER.pack(MAGIC, *header), *token_ids, *index)),
        )
        shard_stats = (len(doc_ids), bounds[-1], sum(map(len, index)), min_id, max_id)
        row = [
            pa.array([filename]),
            *(pa.array([value], pa.int64()) for value in shard_stats),
        ]
        yield pa.record_batch(
            row, [column.split()[0] for column in MANIFEST_SCHEMA.split(",")]
        )


def _encode_shards(
    tokenizer: Broadcast, end_id: int, shard_tokens: int, batches: Batches
) -> Iterator[list[tuple[pa.Array, np.ndarray, np.ndarray]]]:
    """Tokenize the batches and yield each shard as a list of ``(doc_ids, sizes, token_ids)`` chunks."""
    chunks, n_tokens = [], 0
    for batch in rebatch_by_bytes(batches, min(shard_tokens, 2 << 20)):
        encoder = get_encoder(tokenizer)
        tokens = encoder.encode(batch["text"])
        dtype = "<u2" if max(encoder.max_id, end_id) < 1 << 16 else "<u4"
        token_ids = np.insert(tokens.values.astype(dtype), tokens.bounds[1:], end_id)
        # Copy the doc ids, since a slice would keep the batch's texts in memory.
        chunks.append(
            (pa.concat_arrays([batch["doc_id"]]), tokens.sizes + 1, token_ids)
        )
        n_tokens += len(token_ids)
        if n_tokens >= shard_tokens:
            yield chunks
            chunks, n_tokens = [], 0
    if chunks:
        yield chunks


def _read_shards(
    folder: str, between: tuple[int, int] | None, packed: bool, batches: Batches
) -> Batches:
    storage = Storage()
    for entry in (row for batch in batches for row in batch.to_pylist()):
        with storage.open(f"{folder}/{entry['shard']}") as file:
            reader = ShardReader(file)
            doc_start, doc_end = reader.find(*between) if between else (0, len(reader))
            bounds = reader.boundaries.take(np.arange(doc_start, doc_end + 1)).view(
                np.int64
            )
            for start, end in cuts(np.diff(bounds), READ_BATCH_TOKENS):
                tokens = reader.tokens(doc_start + start, doc_start + end)
                yield pa.record_batch(
                    {
                        "doc_id": reader.doc_ids(doc_start + start, doc_start + end),
                        "start": entry["start"] + bounds[start:end],
                        "n_tokens": tokens.sizes,
                        "ids": _ids_column(tokens, packed),
                    }
                )


def _ids_column(tokens: RaggedArray, packed: bool) -> pa.Array:
    token_ids = tokens.values.astype("<i4")
    bounds = tokens.bounds.astype(np.int32)
    if not packed:
        return pa.ListArray.from_arrays(bounds, token_ids)
    buffers = [None, pa.py_buffer(bounds * token_ids.itemsize), pa.py_buffer(token_ids)]
    return pa.Array.from_buffers(pa.binary(), len(tokens), buffers)
