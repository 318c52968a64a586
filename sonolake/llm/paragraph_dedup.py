"""Deduplicate passages in documents using paragraph-level MinHash LSH.

Each long paragraph is hashed into MinHash bands tuned for a target recall. Paragraphs that collide
in a band are verified by exact Jaccard similarity and clustered into connected components (see
``set_join``). The first paragraph of each component is kept and the rest are removed.

Paragraph matching misses passages that are embedded in a paragraph or span several short ones. To
catch these, every *run* of ``min_words`` consecutive words is treated as a floating paragraph with
a single band: its minimizer, the smallest of its window hashes. Adjacent runs usually share a
minimizer and are merged into one *segment*. Colliding segments are verified by exact match: as a
whole if they are identical, and otherwise run by run.

A single edit can push a short paragraph below the similarity threshold, so consecutive short
paragraphs are banded and verified in *groups* of at least ``min_words`` words. Groups overlap, so
connected components would chain across a text; only directly similar groups count as duplicates.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sonolake.llm.batches import rebatch_by_bytes
from sonolake.llm.components import with_component
from sonolake.llm.frames import repartition_small_input, select_id_and_text
from sonolake.llm.jaccard_join import prefix_signatures
from sonolake.llm.set_join import (
    SIGNATURE_SCHEMA,
    SetJoin,
    Similarity,
    signature_columns,
)
from sonolake.llm.words import (
    RaggedArray,
    Words,
    sizes_to_bounds,
    mix64,
    concat_ranges,
    shingles,
    tokenize_whitespace,
    span_hashes,
)
from sonolake.operators.scale import (
    broadcast_if_small,
    materialize,
    materialize_with_size,
    stage,
)
from sonolake.runtime import Batches, map_batches

# A span is a UTF-8 byte range. The version distinguishes different texts with the same id.
SPAN_SCHEMA = "doc_id long, version int, start int, stop int"
DOCUMENT_KEY = ["doc_id", "version"]
# A span plus the hash of its words.
PASSAGE_SCHEMA = f"{SPAN_SCHEMA}, wording long"
# Window length as a fraction of the run length. It does not affect the result:
# shorter windows produce fewer segments but more false-positive collisions.
WINDOW_FRACTION = 0.5
# Group lengths as multiples of min_words. Longer groups tolerate closely spaced edits.
GROUP_LENGTH_FACTORS = (1, 1.5, 2)
# A band with more distinct groups than this is a hot key and no longer selective.
CROWDED_BAND = 256
# Frequency counters per group for ordering shingles in hot bands. Near-duplicates add few shingles.
COUNTERS_PER_GROUP = 8


class BandingParams(NamedTuple):
    """LSH parameters: ``bands`` bands of ``rows`` MinHash values each."""

    bands: int
    rows: int

    @classmethod
    def tuned(
        cls, threshold: float, recall: float, max_hashes: int = 64
    ) -> BandingParams:
        """Return the most selective banding that achieves ``recall`` for pairs at ``threshold``."""
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).chance(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot give a recall of {recall} at {threshold}"
        )

    def chance(self, jaccard: float) -> float:
        """Return the probability that two sets with this similarity collide in at least one band."""
        return 1 - (1 - jaccard**self.rows) ** self.bands


def remove_repeated_passages(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    *,
    min_words: int = 50,
    recall: float = 0.99,
    floating: bool = True,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove duplicate passages from documents.

    Returns ``(doc_id, has_repeats, n_bytes_removed, removed, text)`` for each row.

    Each line is a paragraph. A paragraph of at least ``min_words`` is removed if it is similar,
    directly or transitively, to one in a document with a smaller id or earlier in the same document.
    With ``floating``, any run of at least ``min_words`` that appears verbatim in a document with a
    smaller id is also removed, from its first word to its last; shorter runs are kept. ``floating``
    also removes groups of consecutive short paragraphs, totalling at least ``min_words``, that are
    similar to a group in a document with a smaller id. ``removed`` lists the UTF-8 byte ranges
    removed from ``text``. ``has_repeats`` is also true for the document that keeps the passage.

    Null texts are treated as empty, and long texts are never truncated. Duplicate rows count as one
    document and produce identical output, and rows with a null id are left unchanged. Other columns
    are ignored, and empty input returns an empty DataFrame.
    """
    if min_words < 1:
        raise ValueError(f"A passage needs a word at least, not {min_words}")
    texts = select_id_and_text(docs, id_col, text_col).withColumn(
        "version", F.hash("text")
    )
    texts_with_id = texts.filter("doc_id IS NOT NULL")
    duplicates = _find_duplicate_paragraphs(
        texts_with_id, similarity, min_words, recall
    )
    if floating:
        duplicates = duplicates.unionByName(
            _find_duplicate_groups(texts_with_id, similarity, min_words, recall)
        )
        duplicates = duplicates.unionByName(
            _find_duplicate_runs(texts_with_id, min_words)
        )
    with_removals = texts.join(
        broadcast_if_small(_merge_removal_ranges(duplicates)), DOCUMENT_KEY, "left"
    ).selectExpr(
        "doc_id",
        "removed IS NOT NULL AS has_repeats",
        "coalesce(removed, array()) AS removed",
        "binary(text) AS bytes",
    )
    retained_slices_sql = """zip_with(array(0) || removed.stop, removed.start || array(length(bytes)),
                         (since, upto) -> string(substring(bytes, since + 1, upto - since)))"""
    return with_removals.selectExpr(
        "doc_id",
        "has_repeats",
        "aggregate(removed, 0L, (n, cut) -> n + cut.stop - cut.start) AS n_bytes_removed",
        "removed",
        f"array_join({retained_slices_sql}, '') AS text",
    )


def _find_duplicate_paragraphs(
    texts: DataFrame, similarity: Similarity, min_words: int, recall: float
) -> DataFrame:
    """Return near-duplicate paragraph spans; ``is_first`` flags the first in each component."""
    span_signatures = _build_span_signatures(
        texts, similarity, recall, partial(_select_long_lines, min_words)
    )
    signatures = materialize(
        span_signatures.withColumn("item", F.monotonically_increasing_id())
    )
    spans = signatures.select("item", *DOCUMENT_KEY, "start", "stop")
    components = SetJoin(
        signatures, partial(_add_text, texts, spans), similarity
    ).components()
    labelled = with_component(spans, components, "item", "component")
    position = F.struct(*DOCUMENT_KEY, "start")
    component_bounds = labelled.groupBy("component").agg(
        F.min(position).alias("low"), F.max(position).alias("high")
    )
    return labelled.join(
        materialize(component_bounds.filter("low < high")), "component"
    ).select(
        *DOCUMENT_KEY, "start", "stop", (position == F.col("low")).alias("is_first")
    )


def _find_duplicate_groups(
    texts: DataFrame, similarity: Similarity, min_words: int, recall: float
) -> DataFrame:
    """Return the spans of groups that have a near-duplicate in another document, with ``is_first``."""
    span_signatures = _build_span_signatures(
        texts, similarity, recall, partial(_group_short_lines, min_words)
    )
    # Most groups collide only with overlapping groups, so filter them out before materializing.
    bands = span_signatures.selectExpr(
        "doc_id", "start", "stop", "explode(keys) AS band"
    )
    shared_bands = broadcast_if_small(
        _doc_id_range_by_key(bands, "band").filter("low < high").select("band")
    )
    span_key = ["doc_id", "start", "stop"]
    colliding = bands.join(shared_bands, "band", "semi").select(span_key).distinct()
    candidates = span_signatures.join(broadcast_if_small(colliding), span_key, "semi")
    signatures = materialize(
        candidates.withColumn("item", F.monotonically_increasing_id())
    )
    spans = signatures.select("item", *DOCUMENT_KEY, "start", "stop")
    set_join = _build_group_join(
        signatures, partial(_add_text, texts, spans), similarity
    )
    return set_join.repeats("doc_id").select(*DOCUMENT_KEY, "start", "stop", "is_first")


def _build_group_join(
    signatures: DataFrame, add_text: Callable, similarity: Similarity
) -> SetJoin:
    """Build a single similarity join over all colliding groups.

    Near-duplicates collide in the same bands whether or not they meet the threshold. Groups in
    these hot bands, and groups that collide with them, are paired by prefix filtering on their
    rarest shingles, which misses no similar pair among them. They keep any bands shared with groups
    outside this set, so all other candidate pairs are preserved. The set is computed from only the
    few bands that distinct shingle sets share.
    """
    distinct_sets = stage(
        signatures.groupBy("fingerprint", "keys").agg(F.min("item").alias("item"))
    )
    bands = distinct_sets.selectExpr("item", "explode(keys) AS band")
    shared_bands = stage(
        bands.join(stage(bands.groupBy("band").count().filter("count > 1")), "band")
    )
    hot_items = materialize_with_size(
        shared_bands.filter(f"count > {CROWDED_BAND}").select("item").distinct()
    )
    if not hot_items.n_rows:
        return SetJoin(
            signatures.withColumn("n_prefix", F.lit(0)), add_text, similarity
        )
    hot_item_bands = stage(
        shared_bands.join(hot_items.for_join, "item", "semi").select("band").distinct()
    )
    prefix_items = materialize_with_size(
        shared_bands.join(hot_item_bands, "band", "semi").select("item").distinct()
    )
    boundary_bands = (
        shared_bands.join(prefix_items.for_join, "item", "semi")
        .join(
            stage(
                shared_bands.join(prefix_items.for_join, "item", "anti").select("band")
            ),
            "band",
            "semi",
        )
        .groupBy("item")
        .agg(F.sort_array(F.collect_list("band")).alias("exits"))
    )
    texts = stage(add_text(prefix_items.rows).selectExpr("item AS doc_id", "text"))
    new_keys = (
        prefix_signatures(texts, similarity, COUNTERS_PER_GROUP * prefix_items.n_rows)
        .selectExpr("item", "keys AS prefix")
        .join(distinct_sets.drop("keys"), "item")
        .join(boundary_bands, "item", "left")
        .drop("item")
    )
    rekeyed = signatures.join(stage(new_keys), "fingerprint", "left").selectExpr(
        "* EXCEPT (keys, prefix, exits)",
        "coalesce(prefix || coalesce(exits, array()), keys) AS keys",
        "zeroifnull(array_size(prefix)) AS n_prefix",
    )
    return SetJoin(stage(rekeyed), add_text, similarity)


def _build_span_signatures(
    texts: DataFrame, similarity: Similarity, recall: float, pick: Callable
) -> DataFrame:
    """Return the span and signature of each line range selected by ``pick``."""
    signature_fn = partial(
        _compute_signatures,
        similarity,
        BandingParams.tuned(similarity.threshold, recall),
        pick,
    )
    return map_batches(
        repartition_small_input(texts),
        signature_fn,
        f"{SPAN_SCHEMA}, {SIGNATURE_SCHEMA}",
    )


def _add_text(texts: DataFrame, places: DataFrame, rows: DataFrame) -> DataFrame:
    requested_spans = broadcast_if_small(rows.join(places, "item").distinct())
    doc_bytes = texts.selectExpr(*DOCUMENT_KEY, "binary(text) AS bytes")
    span_text = F.expr("string(substring(bytes, start + 1, stop - start))")
    return doc_bytes.join(requested_spans, DOCUMENT_KEY).withColumn("text", span_text)


def _find_duplicate_runs(texts: DataFrame, min_words: int) -> DataFrame:
    """Return spans covering exactly the runs that occur in multiple documents, with ``is_first``."""
    # Computing all segments twice is cheaper than persisting them.
    segments = map_batches(
        repartition_small_input(texts),
        partial(_group_runs_by_minimizer, min_words),
        f"{PASSAGE_SCHEMA}, band long",
    )
    shared_bands = materialize(
        _doc_id_range_by_key(segments, "band").filter("low < high").select("band")
    )
    colliding = stage(segments.join(shared_bands, "band", "semi"))
    doc_id_ranges = stage(_doc_id_range_by_key(colliding, "band", "wording"))
    ambiguous_bands = materialize(
        doc_id_ranges.groupBy("band").count().filter("count > 1").select("band")
    )
    # Copies of a segment in later documents are removed whole, so only the first is compared run by run.
    first_occurrences = doc_id_ranges.join(ambiguous_bands, "band", "semi").selectExpr(
        "wording", "low AS doc_id"
    )
    candidate_spans = (
        colliding.join(materialize(first_occurrences), ["wording", "doc_id"], "semi")
        .groupBy(*DOCUMENT_KEY)
        .agg(F.flatten(F.collect_set(F.array("start", "stop"))).alias("edges"))
    )
    candidate_docs = texts.join(broadcast_if_small(candidate_spans), DOCUMENT_KEY)
    runs = stage(
        map_batches(candidate_docs, partial(_enumerate_runs, min_words), PASSAGE_SCHEMA)
    )
    duplicate_runs = _filter_shared_passages(
        runs, materialize(_doc_id_range_by_key(runs, "wording").filter("low < high"))
    )
    return _filter_shared_passages(colliding, doc_id_ranges.filter("low < high")).union(
        duplicate_runs
    )


def _doc_id_range_by_key(passages: DataFrame, *keys: str) -> DataFrame:
    """Return the minimum (``low``) and maximum (``high``) document id for each key."""
    return passages.groupBy(*keys).agg(
        F.expr("min(doc_id) low"), F.expr("max(doc_id) high")
    )


def _filter_shared_passages(passages: DataFrame, doc_id_ranges: DataFrame) -> DataFrame:
    """Return the spans of ``passages`` whose hash is in ``doc_id_ranges``, with ``is_first``."""
    return passages.join(doc_id_ranges, "wording").selectExpr(
        *DOCUMENT_KEY, "start", "stop", "doc_id = low AS is_first"
    )


def _merge_removal_ranges(duplicates: DataFrame) -> DataFrame:
    """Merge each document's duplicate spans into sorted, disjoint ``removed`` ranges.

    First occurrences are excluded from the ranges, but their documents still get a row.
    """
    preceding_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("start", "stop")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    removal_stop = F.expr("if(is_first, NULL, stop)")
    range_start_sql = "if(NOT is_first AND start > coalesce(reached, -1), struct(start, reached), NULL)"
    return (
        duplicates.withColumn("reached", F.max(removal_stop).over(preceding_window))
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.expr(f"sort_array(collect_list({range_start_sql})) cuts"),
            F.max(removal_stop).alias("stop"),
        )
        .selectExpr(
            *DOCUMENT_KEY,
            """transform(cuts, (cut, i) ->
                 struct(cut.start AS start, coalesce(get(cuts, i + 1).reached, stop) AS stop)
               ) AS removed""",
        )
    )


def _compute_signatures(
    similarity: Similarity, banding: BandingParams, pick: Callable, batches: Batches
) -> Batches:
    for rows in rebatch_by_bytes(batches):
        words = tokenize_whitespace(rows["text"])
        line_offsets = np.union1d(
            words.origins, np.flatnonzero(words.data == ord("\n")) + 1
        )
        lines = RaggedArray(
            words.hashes().values, np.searchsorted(words.starts, line_offsets)
        )
        start_lines, end_lines = pick(
            lines, np.searchsorted(line_offsets, words.origins)
        )
        sizes = lines.bounds[end_lines] - lines.bounds[start_lines]
        paragraphs = RaggedArray(
            lines.values[concat_ranges(lines.bounds[start_lines], sizes)],
            sizes_to_bounds(sizes),
        )
        shingle_sets = shingles(paragraphs, similarity.shingle_words).as_sets()
        spans = _span_columns(
            rows, words, line_offsets[start_lines], line_offsets[end_lines]
        )
        yield pa.record_batch(
            spans
            | signature_columns(shingle_sets, _compute_band_keys(shingle_sets, banding))
        )


def _select_long_lines(
    min_words: int, lines: RaggedArray, _: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    long_lines = np.flatnonzero(lines.sizes >= min_words)
    return long_lines, long_lines + 1


def _group_short_lines(
    min_words: int, lines: RaggedArray, texts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return ranges of consecutive short lines that total at least ``min_words``.

    ``texts`` holds the index of each document's first line. The ranges are every maximal block of
    short lines and, for each of ``GROUP_LENGTH_FACTORS``, the shortest range of that length starting
    at each line and the shortest ending there. No range starts or ends with a blank line.
    """
    is_long = lines.sizes >= min_words
    short_lines = np.flatnonzero(~is_long & (lines.sizes > 0))
    block_ids = np.searchsorted(
        np.union1d(texts, np.flatnonzero(is_long)), short_lines, "right"
    )
    start_words = lines.bounds[short_lines]
    end_words = lines.bounds[short_lines + 1]
    indices = np.arange(len(short_lines))
    groups = [
        (
            np.searchsorted(block_ids, block_ids),
            np.searchsorted(block_ids, block_ids, "right") - 1,
        )
    ]
    for n_words in (math.ceil(min_words * factor) for factor in GROUP_LENGTH_FACTORS):
        groups.append((indices, np.searchsorted(end_words, start_words + n_words)))
        groups.append(
            (np.searchsorted(start_words, end_words - n_words, "right") - 1, indices)
        )
    group_bounds = np.hstack(groups)
    first_idx, last_idx = group_bounds[
        :, (group_bounds[0] >= 0) & (group_bounds[1] < len(short_lines))
    ]
    is_valid = (block_ids[first_idx] == block_ids[last_idx]) & (
        end_words[last_idx] - start_words[first_idx] >= min_words
    )
    first_idx, last_idx = np.divmod(
        np.unique(first_idx[is_valid] * len(short_lines) + last_idx[is_valid]),
        len(short_lines),
    )
    return short_lines[first_idx], short_lines[last_idx] + 1


def _compute_band_keys(
    shingle_sets: RaggedArray, banding: BandingParams
) -> RaggedArray:
    """Compute one LSH key per set and band.

    The hashes are already random, so multiplying by an odd factor is enough to permute them.
    """
    hashes = shingle_sets.values.astype(np.uint32)
    starts = shingle_sets.bounds[:-1]
    factors = (
        mix64(np.arange(1, math.prod(banding) + 1, dtype=np.uint64)).astype(np.uint32)
        | 1
    )
    keys = np.empty((len(shingle_sets), banding.bands), np.uint64)
    for band, band_factors in enumerate(factors.reshape(banding)):
        key = np.full(len(shingle_sets), band << 32, np.uint64)
        for factor in band_factors:
            key = mix64(key + np.minimum.reduceat(hashes * factor, starts))
        keys[:, band] = key
    return RaggedArray(keys.ravel(), np.arange(len(shingle_sets) + 1) * banding.bands)


def _group_runs_by_minimizer(min_words: int, batches: Batches) -> Batches:
    """Merge adjacent runs of ``min_words`` that share a minimizer into segments."""
    window_size = math.ceil(min_words * WINDOW_FRACTION)
    windows_per_run = min_words - window_size + 1
    for rows in rebatch_by_bytes(batches):
        words = tokenize_whitespace(rows["text"])
        hashes = words.hashes()
        windows = shingles(hashes, window_size)
        # Pack the window index into the low 32 bits so the minimum also gives its position.
        rolling_min = windows.values >> 32 << 32 | np.arange(
            len(windows.values), dtype=np.uint64
        )
        covered = 1
        while step := min(covered, windows_per_run - covered):
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            covered = covered + step
        runs = concat_ranges(
            windows.bounds[:-1], np.maximum(hashes.sizes - min_words + 1, 0)
        )
        minimizer_idx = rolling_min[runs].astype(np.uint32).astype(np.int64)
        segment_starts = np.flatnonzero(np.diff(minimizer_idx, prepend=-1))
        row_idx = np.searchsorted(windows.bounds, runs[segment_starts], "right") - 1
        start_words = (
            runs[segment_starts] - windows.bounds[row_idx] + hashes.bounds[row_idx]
        )
        end_words = (
            start_words + np.diff(segment_starts, append=len(runs)) + min_words - 1
        )
        bands = windows.values[minimizer_idx[segment_starts]].view(np.int64)
        yield pa.record_batch(
            _passage_columns(rows, words, hashes, start_words, end_words)
            | {"band": bands}
        )


def _enumerate_runs(min_words: int, batches: Batches) -> Batches:
    """Yield every run of ``min_words`` in the segments given by the start/stop pairs in ``edges``."""
    for rows in rebatch_by_bytes(batches):
        words = tokenize_whitespace(rows["text"])
        segment_offsets = RaggedArray.from_arrow(rows["edges"])
        word_idx = np.searchsorted(
            words.starts, segment_offsets.values + words.origins[segment_offsets.owners]
        )
        start_words, end_words = word_idx.reshape(-1, 2).T
        run_starts = concat_ranges(start_words, end_words - start_words - min_words + 1)
        yield pa.record_batch(
            _passage_columns(
                rows, words, words.hashes(), run_starts, run_starts + min_words
            )
        )


def _passage_columns(
    rows: pa.RecordBatch,
    words: Words,
    hashes: RaggedArray,
    start_words: np.ndarray,
    end_words: np.ndarray,
) -> dict:
    """Build the ``PASSAGE_SCHEMA`` columns for word ranges, including a trailing space if present."""
    stops = words.ends[end_words - 1]
    spans = _span_columns(
        rows, words, words.starts[start_words], stops + (words.data[stops] == 0x20)
    )
    return spans | {
        "wording": span_hashes(hashes.values, start_words, end_words).view(np.int64)
    }


def _span_columns(
    rows: pa.RecordBatch, words: Words, starts: np.ndarray, stops: np.ndarray
) -> dict:
    """Build the ``SPAN_SCHEMA`` columns from byte ranges in the concatenated text of ``rows``."""
    row_idx = np.searchsorted(words.origins, starts, "right") - 1
    text_starts = words.origins[row_idx]
    text_ends = words.origins[row_idx + 1] - 1
    return {
        **{name: rows[name].take(row_idx) for name in DOCUMENT_KEY},
        "start": (starts - text_starts).astype(np.int32),
        "stop": (np.minimum(stops, text_ends) - text_starts).astype(np.int32),
    }
