"""Exact Jaccard similarity self-join on word shingles, using grouped prefix filtering.

Under any global shingle ordering, similar sets overlap in their first few elements, or *prefixes*.
Sorting rare shingles first keeps prefix lookups cheap. Documents are grouped by prefix and size,
candidate group pairs are pruned by size, position and prefix overlap, and the remaining documents
are verified on their full text (Bouros, Ge and Mamoulis, PVLDB 2012); see ``set_join``.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sonolake.llm.batches import rebatch_by_bytes
from sonolake.llm.components import with_component
from sonolake.llm.frames import (
    repartition_small_input,
    select_id_and_text,
    deduplicate_by_key,
    unused_column_name,
    exclude_ids,
)
from sonolake.llm.partner_search import RANK_BITS
from sonolake.llm.set_join import (
    SIGNATURE_SCHEMA,
    SetJoin,
    Similarity,
    signature_columns,
)
from sonolake.llm.words import RaggedArray, shingles, tokenize_whitespace
from sonolake.operators.scale import (
    broadcast_if_small,
    materialize,
    materialize_with_size,
)
from sonolake.runtime import Batches, map_batches

# Prefixes are extended so that similar sets share this many prefix shingles, which prunes pairs
# that only share a common phrase (Wang, Li and Feng, SIGMOD 2012).
PREFIX_OVERLAP = 4
# Maximum number of shingle frequency counters, and the number of slices they are aggregated in.
N_COUNTERS = 1 << 22
COUNTER_SLICES = 256
# Maximum counting tasks per core. Kept low because each task shuffles the full counter array.
COUNTING_WAVES = 2


def jaccard_components(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    *,
    count_links: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id)`` for each row, with no similar pair missed.

    Text is split on ASCII whitespace and ASCII letters are lowercased. A text shorter than the
    shingle width forms one shingle. Pairs at or above the threshold are linked, and
    ``component_id`` is the smallest id in the connected component. Shingles are compared by 64-bit
    hash. ``count_links`` adds ``n_links``, the number of directly linked documents, which is exact
    if ids are unique. Counting links is quadratic in the size of a near-duplicate cluster, whereas
    finding components is usually linear.

    Null or blank texts have no shingles or links, and long texts are never truncated. Rows with the
    same id are treated as one document with the links of all their texts. Rows with a null id have
    no links and no component. Other columns are ignored, and empty input produces empty output.
    """
    texts = select_id_and_text(docs, id_col, text_col)
    signatures = materialize(
        prefix_signatures(repartition_small_input(texts), similarity)
    )

    def add_text(df: DataFrame) -> DataFrame:
        return texts.join(broadcast_if_small(df), F.expr("doc_id = item"))

    valid_signatures = signatures.filter("item IS NOT NULL AND size > 0")
    join = SetJoin(valid_signatures, add_text, similarity, PREFIX_OVERLAP)
    sizes = signatures.selectExpr("item AS doc_id", "bigint(size) AS n_shingles")
    result = with_component(sizes, join.components(), "doc_id", "component_id")
    if not count_links:
        return result
    counts = join.link_counts().groupBy("item").max("n_links").toDF("doc_id", "n_links")
    return result.join(counts, "doc_id", "left").fillna({"n_links": 0})


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the smallest id in each connected component.

    All columns are preserved. If several rows share that id, only one is kept. Rows with a null id,
    or with a unique id and no words, are always kept. Empty input produces empty output.
    """
    components = jaccard_components(docs, similarity, id_col=id_col, text_col=text_col)
    id_counts = components.dropna().groupBy("doc_id", "component_id").count()
    duplicates = materialize(id_counts.filter("doc_id != component_id OR count > 1"))
    unique_docs = exclude_ids(docs, duplicates.select("doc_id"), id_col)
    temp_col = unused_column_name(docs)
    repeated_ids = materialize_with_size(
        duplicates.filter("doc_id = component_id").select("doc_id").toDF(temp_col)
    )
    if not repeated_ids.n_rows:
        return unique_docs
    repeated_docs = docs.join(
        repeated_ids.for_join, F.col(id_col) == F.col(temp_col), "semi"
    )
    return unique_docs.union(deduplicate_by_key(repeated_docs, id_col))


def prefix_signatures(
    texts: DataFrame, similarity: Similarity, n_counters: int = N_COUNTERS
) -> DataFrame:
    """Build a signature from the rarest shingles of each ``text``, with ``doc_id`` as ``item``.

    Frequencies are estimated with about ``n_counters`` counters; lower it to save memory on small
    inputs.
    """
    n_counters = min(
        max(1 << (n_counters - 1).bit_length(), COUNTER_SLICES), N_COUNTERS
    )
    commonness = _estimate_shingle_frequencies(
        texts.select("text"), similarity.shingle_words, n_counters
    )
    return map_batches(
        texts,
        partial(_compute_signatures, similarity, commonness),
        f"item long, {SIGNATURE_SCHEMA}",
    )


def _estimate_shingle_frequencies(
    texts: DataFrame, width: int, n_counters: int
) -> Broadcast:
    """Count shingles per hash bucket and broadcast the counts, log-scaled to one byte each.

    Hash collisions only make the ordering approximate; the join result is the same for any order.
    """
    sc = texts.sparkSession.sparkContext
    coalesced = texts.coalesce(COUNTING_WAVES * sc.defaultParallelism)
    schema = "slice int, counts binary"
    partial_counts = map_batches(coalesced, partial(_count, width, n_counters), schema)
    totals = map_batches(
        partial_counts.repartition("slice"), partial(_sum_counters, n_counters), schema
    )
    slices = {
        slice_id: np.frombuffer(total, np.float32)
        for slice_id, total in totals.collect()
    }
    min_count = min(map(np.min, slices.values()), default=0)
    log_counts = np.zeros((COUNTER_SLICES, n_counters // COUNTER_SLICES), np.uint8)
    for slice_id, counts in slices.items():
        log_counts[slice_id] = np.minimum(10 * np.log2(1 + (counts - min_count)), 255)
    return sc.broadcast(log_counts.ravel())


def _count(width: int, n_counters: int, batches: Batches) -> Batches:
    counts = np.zeros(n_counters, np.float32)
    for batch in rebatch_by_bytes(batches):
        hashes = shingles(tokenize_whitespace(batch["text"]).hashes(), width).values
        np.add.at(counts, _counter_index(hashes, n_counters), np.float32(1))
    compressed = [
        pa.compress(part, "zstd", asbytes=True)
        for part in np.split(counts, COUNTER_SLICES)
    ]
    yield pa.record_batch(
        {"slice": np.arange(COUNTER_SLICES, dtype=np.int32), "counts": compressed}
    )


def _sum_counters(n_counters: int, batches: Batches) -> Batches:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for slice_id, compressed in zip(*batch.to_pydict().values(), strict=True):
            counts = pa.decompress(compressed, 4 * n_counters // COUNTER_SLICES, "zstd")
            totals[slice_id] = totals.get(slice_id, np.float64(0)) + np.frombuffer(
                counts, np.float32
            )
    sums = pa.array(
        [total.astype(np.float32).tobytes() for total in totals.values()], pa.binary()
    )
    yield pa.record_batch({"slice": pa.array(list(totals), pa.int32()), "counts": sums})


def _compute_signatures(
    similarity: Similarity, commonness: Broadcast, batches: Batches
) -> Batches:
    numerator, denominator = similarity.ratio
    for batch in rebatch_by_bytes(batches):
        hashes = shingles(
            tokenize_whitespace(batch["text"]).hashes(), similarity.shingle_words
        )
        counter_indices = _counter_index(hashes.values, len(commonness.value))
        log_counts = commonness.value[counter_indices].astype(np.uint64)
        sort_keys = log_counts << (64 - RANK_BITS) | hashes.values >> RANK_BITS
        sets = RaggedArray(sort_keys, hashes.bounds).as_sets()
        max_mismatches = sets.sizes * (denominator - numerator) // denominator
        prefixes = sets.heads(np.minimum(max_mismatches + PREFIX_OVERLAP, sets.sizes))
        yield pa.record_batch(
            {"item": batch["doc_id"], **signature_columns(sets, prefixes)}
        )


def _counter_index(hashes: np.ndarray, n_counters: int) -> np.ndarray:
    return hashes.view(np.int64) & (n_counters - 1)
