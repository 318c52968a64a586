"""Detect benchmark contamination in documents using SimHash over sliding windows.

Benchmark items are grouped by length. For each length class, a window slides over every document
and its words are hashed to a 64-bit SimHash (Charikar, STOC 2002). A multi-index over four blocks
of bits returns every stored fingerprint within a Hamming radius (Norouzi, Punjani and Fleet, CVPR
2012). Each candidate is then verified by the exact weighted containment of the item's shingles.

Windows are slightly shorter than their items and use a stride of several words. To compensate,
each item is indexed at every shift, so an exact copy always has one window at distance zero. A
truncated copy may fall between two strides, so extra windows are added at the end of each document
and at the start of each run of benchmark shingles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sonolake.llm.batches import rebatch_by_bytes
from sonolake.llm.frames import (
    repartition_small_input,
    select_id_and_text,
    with_running_totals,
    exclude_ids,
)
from sonolake.llm.simhash import HammingIndex, WindowHasher, variants_per_fingerprint
from sonolake.llm.words import (
    RaggedArray,
    sizes_to_bounds,
    tokenize_letters,
    concat_ranges,
    shingles,
)
from sonolake.operators.scale import materialize, materialize_with_metrics
from sonolake.runtime import Batches, map_batches

# Window sizes are odd to avoid ties in SimHash bit votes, and grow by a factor of about 1.4.
WINDOW_WORDS = np.array([5, 7, 11, 15, 21, 31, 43, 63, 89, 127, 181, 255])
STRIDES = WINDOW_WORDS // 4
MATCH_SCHEMA = (
    "doc_id long, item_id long, similarity double, start_word long, end_word long"
)
# Words hashed per chunk. Bounds memory, since the cumulative bit counts take 64 bytes per word.
SCAN_BATCH_WORDS = 1 << 16


@dataclass(frozen=True)
class MatchConfig:
    """Matching criteria and index settings for leak detection.

    Attributes:
        shingle_words: Number of words per shingle.
        threshold: Minimum weighted fraction of an item's shingles that must match. Shingles have
            IDF weight ``log(1 + items / items containing it)``, which downweights common prompts.
        radius: Maximum Hamming distance for a candidate fingerprint. Changing one word in twenty
            flips about six bits. A radius of 7 makes the index eight times smaller.
        max_index_entries: Maximum entries per index, though a single item may exceed it. Larger
            benchmarks are partitioned, and the documents are scanned once per partition.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    radius: int = 11
    max_index_entries: int = 1 << 25


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Return ``(doc_id, item_id, similarity, start_word, end_word)`` per item found in a document.

    Words are runs of letters and digits; matching ignores case, punctuation and whitespace. If an
    item matches a document more than once, the most similar match is returned, or the first on a
    tie. Null items and items under five words are not evidence of a leak and never match.

    Null or empty documents have no matches, and long ones are never truncated. Duplicate rows and
    items produce duplicate matches, and null ids are preserved. Other columns are ignored. The
    result is empty if either input is empty.
    """
    partitions = _partition_benchmark(
        select_id_and_text(benchmark, item_id_col, item_text_col), config
    )
    texts = repartition_small_input(select_id_and_text(docs, id_col, text_col))
    sc = docs.sparkSession.sparkContext
    scans = (
        partial(_scan, sc.broadcast(_BenchmarkIndex(p.toArrow(), config)))
        for p in partitions
    )
    return reduce(
        DataFrame.union, (map_batches(texts, scan, MATCH_SCHEMA) for scan in scans)
    )


def contamination_report(
    docs: DataFrame, leaks: DataFrame, *, id_col: str = "doc_id"
) -> DataFrame:
    """Return ``(doc_id, contaminated, n_items, item_id, similarity)`` for each row of ``docs``.

    ``item_id`` is the most similar item in ``leaks``, with ties broken by smallest id. Clean
    documents get a null ``item_id`` and a ``similarity`` of 0. The join is null-safe, so rows with
    the same id, including null, get the same result.
    """
    leak_summary = leaks.groupBy(F.col("doc_id").alias("leaking")).agg(
        F.count_distinct(F.struct("item_id")).alias("n_items"),
        F.expr("min_by(item_id, struct(-similarity, item_id)) AS item_id"),
        F.max("similarity").alias("similarity"),
    )
    doc_ids = docs.select(F.col(id_col).cast("long").alias("doc_id"))
    return doc_ids.join(leak_summary, F.expr("doc_id <=> leaking"), "left").selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "zeroifnull(n_items) AS n_items",
        "item_id",
        "zeroifnull(similarity) AS similarity",
    )


def drop_contaminated(
    docs: DataFrame, leaks: DataFrame, *, id_col: str = "doc_id"
) -> DataFrame:
    """Drop documents whose id is in ``leaks``, keeping all columns and rows with a null id."""
    return exclude_ids(docs, leaks.select("doc_id"), id_col)


def _partition_benchmark(benchmark: DataFrame, config: MatchConfig) -> list[DataFrame]:
    """Split items into index-sized partitions by length, so each needs few window sizes."""
    items, n_shifts = _build_weighted_items(benchmark, config)
    capacity = max(
        config.max_index_entries // variants_per_fingerprint(config.radius), 1
    )
    items = materialize(
        with_running_totals(items, [F.size("words"), "row"], stop=F.col("n_shifts"))
    )
    n_partitions = max(math.ceil(n_shifts / capacity), 1)
    return [
        items.filter(f"(stop - 1) DIV {capacity} = {n}") for n in range(n_partitions)
    ]


def _build_weighted_items(
    benchmark: DataFrame, config: MatchConfig
) -> tuple[DataFrame, int]:
    """Return the items (``words``, sorted ``shingles``, IDF ``weights``) and total shift count."""
    schema = "item_id long, words array<bigint>, shingles array<bigint>, n_shifts long"
    hashed = map_batches(benchmark, partial(_hash_items, config.shingle_words), schema)
    hashed = hashed.filter(F.size("words") >= int(WINDOW_WORDS[0]))
    items, metrics = materialize_with_metrics(
        hashed.withColumn("row", F.monotonically_increasing_id()),
        n="count(*)",
        shifts="zeroifnull(sum(n_shifts))",
    )
    exploded = items.select(
        "row", F.posexplode("shingles").alias("position", "shingle")
    )
    weight = F.struct(
        "position", F.log1p(metrics["n"] / F.col("count")).alias("weight")
    )
    weights = (
        exploded.join(materialize(exploded.groupBy("shingle").count()), "shingle")
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(weight))["weight"].alias("weights"))
    )
    return items.join(weights, "row"), metrics["shifts"]


def _hash_items(shingle_words: int, batches: Batches) -> Batches:
    for batch in rebatch_by_bytes(batches):
        words = tokenize_letters(batch["text"], digits=True).hashes()
        yield pa.record_batch(
            {
                "item_id": batch["doc_id"],
                "words": words.to_arrow(),
                "shingles": shingles(words, shingle_words).as_sets().to_arrow(),
                "n_shifts": words.sizes
                - WINDOW_WORDS[_assign_length_classes(words)]
                + 1,
            }
        )


def _assign_length_classes(items: RaggedArray) -> np.ndarray:
    """Return, per item, the index of the largest window size sure to fall inside an exact copy."""
    return np.searchsorted(WINDOW_WORDS + STRIDES - 1, items.sizes, "right") - 1


class _BenchmarkIndex:
    """A partition of benchmark items, with one Hamming index per required window size."""

    def __init__(self, items: pa.Table, config: MatchConfig) -> None:
        self.matching = config
        self.ids = items["item_id"].to_pylist()
        words, self._shingles, self._weights = (
            RaggedArray.from_arrow(items[name].combine_chunks())
            for name in ("words", "shingles", "weights")
        )
        self._lengths, self._all_shingles = words.sizes, pa.array(
            np.unique(self._shingles.values)
        )
        # Lower bound on the shingles a leak needs, assuming each has its item's maximum weight.
        max_weights = np.maximum.reduceat(
            self._weights.values, self._weights.bounds[:-1]
        )
        self._needed = np.maximum(
            config.threshold * self._weights.sums() // max_weights, 1
        )
        self._indexes = []
        hasher = WindowHasher(words.values)
        length_classes = _assign_length_classes(words)
        for length_class in np.unique(length_classes):
            width = WINDOW_WORDS[length_class]
            members = np.flatnonzero(length_classes == length_class)
            n_shifts = words.sizes[members] - width + 1
            starts = concat_ranges(words.bounds[members], n_shifts)
            item_indices = np.repeat(members, n_shifts)
            index = HammingIndex(hasher.fingerprints(starts, width), config.radius)
            shifts = starts - words.bounds[item_indices]
            self._indexes.append(
                (width, STRIDES[length_class], index, item_indices, shifts)
            )

    def candidates(
        self, words: RaggedArray, run_starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield bounded batches of candidates as (document index, item index, start word)."""
        for chunk_start in range(0, len(words.values), SCAN_BATCH_WORDS):
            chunk = words.values[
                chunk_start : chunk_start + SCAN_BATCH_WORDS + WINDOW_WORDS[-1]
            ]
            hasher = WindowHasher(chunk)
            for width, stride, index, item_indices, shifts in self._indexes:
                doc_indices, offsets = _locate_windows(
                    words,
                    run_starts,
                    width,
                    stride,
                    chunk_start,
                    chunk_start + SCAN_BATCH_WORDS,
                )
                starts = words.bounds[doc_indices] + offsets - chunk_start
                for window, entry in index.near(hasher.fingerprints(starts, width)):
                    yield doc_indices[window], item_indices[entry], offsets[
                        window
                    ] - shifts[entry]

    def regions(
        self, words: RaggedArray, doc_shingles: RaggedArray
    ) -> Iterator[list[int]]:
        """Yield the document index, item index and shingle range to verify for each candidate.

        Windows with many stop words produce many false positives. These are pruned here because
        they contain too few benchmark shingles to reach the threshold.
        """
        is_known = np.asarray(pc.is_in(doc_shingles.values, self._all_shingles))
        known_cumsum = sizes_to_bounds(is_known)
        runs = np.flatnonzero(np.diff(is_known, prepend=False))[::2]
        run_docs = np.searchsorted(doc_shingles.bounds, runs, "right") - 1
        run_starts = runs - doc_shingles.bounds[run_docs] + words.bounds[run_docs]
        for doc_idx, item_idx, item_start in self.candidates(words, run_starts):
            length = self._lengths[item_idx]
            bounds = (item_start - length // 4, item_start + length + length // 4)
            start, stop = (
                np.clip(bound, 0, doc_shingles.sizes[doc_idx]) for bound in bounds
            )
            n_known = (
                known_cumsum[doc_shingles.bounds[doc_idx] + stop]
                - known_cumsum[doc_shingles.bounds[doc_idx] + start]
            )
            if (has_min_shingles := n_known >= self._needed[item_idx]).any():
                candidate_regions = np.stack((doc_idx, item_idx, start, stop), axis=1)[
                    has_min_shingles
                ]
                yield from np.unique(candidate_regions, axis=0).tolist()

    def verify(
        self, doc_shingles: np.ndarray, item_idx: int, start: int, stop: int
    ) -> tuple[float, int, int]:
        """Return the item's weighted containment in a shingle range and the matched word span."""
        item_shingles = self._shingles[item_idx]
        weights = self._weights[item_idx]
        length = self._lengths[item_idx]
        region = doc_shingles[start:stop]
        positions = np.minimum(
            item_shingles.searchsorted(region), len(item_shingles) - 1
        )
        hits = (item_shingles[positions] == region).nonzero()[0]
        if not len(hits):
            return 0.0, 0, 0
        matched, first_hits = np.unique(positions[hits], return_index=True)
        end = start + hits[first_hits.max()] + min(self.matching.shingle_words, length)
        return weights[matched].sum() / weights.sum(), start + hits[0], end


def _locate_windows(
    words: RaggedArray,
    run_starts: np.ndarray,
    width: int,
    stride: int,
    chunk_start: int,
    chunk_stop: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and offset of each window that starts in a chunk of ``words``.

    Windows start every ``stride`` words and at ``run_starts``, and one more ends each document.
    """
    doc_starts = words.bounds[:-1]
    n_windows = np.maximum((words.sizes - width) // stride + 1, 0)
    low, high = (
        np.clip((bound - doc_starts - 1) // stride + 1, 0, n_windows)
        for bound in (chunk_start, chunk_stop)
    )
    extra_starts = np.union1d(
        run_starts, words.bounds[1:][words.sizes >= width] - width
    )
    extra_starts = extra_starts[
        slice(*np.searchsorted(extra_starts, (chunk_start, chunk_stop)))
    ]
    doc_indices = np.searchsorted(words.bounds, extra_starts, "right") - 1
    offsets = extra_starts - doc_starts[doc_indices]
    is_new = (offsets % stride > 0) & (offsets + width <= words.sizes[doc_indices])
    return (
        np.append(np.repeat(np.arange(len(words)), high - low), doc_indices[is_new]),
        np.append(concat_ranges(low, high - low) * stride, offsets[is_new]),
    )


def _scan(broadcast: Broadcast, batches: Batches) -> Batches:
    for batch in rebatch_by_bytes(batches):
        index: _BenchmarkIndex = broadcast.value
        words = tokenize_letters(batch["text"], digits=True).hashes()
        doc_shingles, best_matches = shingles(words, index.matching.shingle_words), {}
        for doc_idx, item_idx, *region in index.regions(words, doc_shingles):
            best_similarity = best_matches.get((doc_idx, item_idx), [0])[0]
            if best_similarity < 1:
                match = index.verify(doc_shingles[doc_idx], item_idx, *region)
                if match[0] >= index.matching.threshold and match[0] > best_similarity:
                    best_matches[doc_idx, item_idx] = match
        if best_matches:
            doc_ids = batch["doc_id"].take([doc_idx for doc_idx, _ in best_matches])
            item_ids = pa.array(
                [index.ids[item_idx] for _, item_idx in best_matches], pa.int64()
            )
            columns = [
                doc_ids,
                item_ids,
                *map(pa.array, zip(*best_matches.values(), strict=True)),
            ]
            yield pa.record_batch(
                columns, [column.split()[0] for column in MATCH_SCHEMA.split(",")]
            )
