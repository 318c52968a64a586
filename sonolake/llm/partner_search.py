"""Candidate generation for checking whether a shingle set has an earlier or later similar set.

A single match is enough, so a cluster of near-duplicates needs no all-pairs comparison. Each set
has ``low`` and ``high``, the minimum and maximum positions at which it occurs, and one *posting*
per key it shares with another set.

The symmetric difference of two sets consists of the prefix shingles ``skipped`` before their first
common key, plus the difference between their *suffixes* (the remaining shingles). Each posting
carries a sketch of its suffix: a digest, and a bitmap in which each shingle flips one bit (Sandes,
Teodoro and Melo, Information Systems 2020). MinHash band keys skip no shingles. This allows three
pruning rules, none of which causes false negatives:

- The Hamming distance between bitmaps is a lower bound on the difference between suffixes.
- Sets with the same size and suffix have the same matches, so only the first and last are needed.
- A pair can be pruned if both postings have skipped more than their half of the allowed difference.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sonolake.llm.batches import cuts, rebatch_by_bytes
from sonolake.llm.words import RaggedArray, mix64, shingle_sets
from sonolake.operators.scale import (
    SizedDataFrame,
    broadcast_if_small,
    materialize_with_size,
    stage,
)
from sonolake.runtime import Batches, map_batches

# A prefix key drops this many low bits of its shingle hash to store its rank in the high bits.
RANK_BITS = 8
BITMAP_COLUMNS = [f"bits{n}" for n in range(4)]
SKETCH_COLUMNS = ["digest", *BITMAP_COLUMNS]
# Larger buckets get heads (representative postings): one per POSTINGS_PER_HEAD, up to MAX_HEADS.
SMALL_BUCKET_SIZE = 8
POSTINGS_PER_HEAD = 32
MAX_HEADS = 64
# Buckets are salted so that each part has at most about this many probe-side postings.
SEEKERS_PER_PART = 8192
POSTINGS_BATCH_SIZE = 1 << 16

Ratio = tuple[int, int]


def with_sketch(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Add a ``sketch`` column computed over all shingles of each ``text``."""
    schema = f"{texts.schema.toDDL()}, sketch array<bigint>"
    return map_batches(texts, partial(_compute_sketches, shingle_words), schema)


def build_shared_postings(
    sets: DataFrame, sketches: DataFrame, ratio: Ratio
) -> DataFrame:
    """Build postings for buckets spanning multiple sets and positions; ``crowd`` is the bucket size."""
    num, denom = ratio
    shared_buckets = (
        sets.selectExpr("explode(keys) AS bucket", "low", "high")
        .groupBy("bucket")
        .agg(F.expr("count(*) AS crowd"), F.expr("min(low) < max(high) AS is_spread"))
        .filter("crowd > 1 AND is_spread")
        .drop("is_spread")
    )
    sketched_sets = sets.join(sketches, "item")
    new_fields = [
        "bucket long",
        "in_prefix boolean",
        "skipped long",
        *(f"{c} long" for c in SKETCH_COLUMNS),
    ]
    schema = ", ".join(
        [sketched_sets.drop("keys", "n_prefix", "sketch").schema.toDDL(), *new_fields]
    )
    postings = map_batches(sketched_sets, _generate_postings, schema)
    eligible_postings = postings.filter(f"skipped * {denom} <= size * {denom - num}L")
    return stage(eligible_postings.join(broadcast_if_small(shared_buckets), "bucket"))


def select_bucket_heads(postings: DataFrame) -> SizedDataFrame:
    """Select representative postings per large bucket, by most duplicates, then earliest position."""
    window = Window.partitionBy("bucket").orderBy(F.desc("n_copies"), "low", "item")
    return materialize_with_size(
        postings.filter(f"crowd > {SMALL_BUCKET_SIZE}")
        .withColumn("rank", F.row_number().over(window))
        .filter(f"rank <= {MAX_HEADS} AND (rank - 1) * {POSTINGS_PER_HEAD} < crowd")
        .select(
            "bucket",
            F.struct("item", "low", "size", "skipped", *BITMAP_COLUMNS).alias("other"),
        )
    )


def find_likely_candidates(
    postings: DataFrame, heads: SizedDataFrame, ratio: Ratio
) -> DataFrame:
    """Return ``(item, size, guide)``, where ``guide`` is the best candidate among earlier heads."""
    best_head = F.max(F.struct(_overlap_slack(ratio).alias("slack"), "other.item"))[
        "item"
    ]
    return (
        postings.join(heads.for_join, "bucket")
        .filter(F.expr("other.low < low") & (_overlap_slack(ratio) >= 0))
        .groupBy("item", "size")
        .agg(best_head.alias("guide"))
    )


def find_remaining_candidates(
    postings: DataFrame, known_ranges: DataFrame, ratio: Ratio
) -> DataFrame:
    """Return the ``(item, guide, size)`` candidate pairs that could extend ``known_ranges``.

    A set with no earlier match probes for one, and a set with no match at all also probes for a
    later one. ``guide`` is the earlier set of each pair.
    """
    num, denom = ratio
    is_early = f"skipped * {num + denom} <= size * {denom - num}L"
    n_parts = f"ceil(crowd / {SEEKERS_PER_PART})"
    probe_side = (
        postings.join(known_ranges.toDF("item", "lowest", "highest"), "item", "left")
        .filter("coalesce(lowest, low) = low")
        .selectExpr(
            "*",
            "coalesce(highest, high) = low AS is_alone",
            f"pmod(xxhash64(item), {n_parts}) AS part",
            f"explode(if(in_prefix AND {is_early}, array(true, false), array(true))) AS is_early",
        )
    )
    index_side = _deduplicate_by_suffix(postings).select(
        "bucket",
        F.expr(f"{is_early} AS is_early"),
        F.expr(f"explode(sequence(0, {n_parts} - 1)) AS part"),
        F.struct("earliest", "latest", "size", "skipped", *BITMAP_COLUMNS).alias(
            "other"
        ),
    )
    is_before = "other.earliest.low < low"
    extends_range = F.expr(f"{is_before} OR is_alone AND other.latest.high > high")
    return (
        index_side.join(probe_side, ["bucket", "is_early", "part"])
        .filter(extends_range & (_overlap_slack(ratio) >= 0))
        .groupBy(
            F.expr(f"if({is_before}, item, other.latest.item) AS item"),
            F.expr(f"if({is_before}, other.earliest.item, item) AS guide"),
        )
        .agg(F.max("size").alias("size"))
    )


def _deduplicate_by_suffix(postings: DataFrame) -> DataFrame:
    """Reduce prefix postings to the ``earliest`` and ``latest`` set per bucket, size and suffix."""
    group_cols = ["bucket", "crowd", "size", "skipped", *SKETCH_COLUMNS]
    first = F.struct("low", "item")
    last = F.struct("high", "item")
    grouped = postings.filter("in_prefix").groupBy(*group_cols)
    deduplicated = grouped.agg(
        F.min(first).alias("earliest"), F.max(last).alias("latest")
    )
    return deduplicated.union(
        postings.filter("NOT in_prefix").select(*group_cols, first, last)
    )


def _overlap_slack(ratio: Ratio) -> Column:
    """Return the margin by which a posting and ``other`` could meet the similarity threshold.

    A negative value means that their key cannot be the first common key of two similar sets.
    """
    num, denom = ratio
    hamming_distance = " + ".join(f"bit_count({c} ^ other.{c})" for c in BITMAP_COLUMNS)
    min_suffix_diff = f"greatest({hamming_distance}, abs(size - skipped - other.size + other.skipped))"
    min_total_diff = f"skipped + other.skipped + {min_suffix_diff}"
    return F.expr(
        f"(size + other.size) * {denom - num}L - ({min_total_diff}) * {num + denom}"
    )


def _compute_sketches(shingle_words: int, batches: Batches) -> Batches:
    for batch in rebatch_by_bytes(batches):
        sets = shingle_sets(batch["text"], shingle_words)
        boundary_sketches = _cumulative_sketches(sets.values)[sets.bounds]
        sketch_values = (boundary_sketches[:-1] ^ boundary_sketches[1:]).ravel()
        sketches = RaggedArray(
            sketch_values, np.arange(len(sets) + 1) * len(SKETCH_COLUMNS)
        )
        yield batch.append_column("sketch", sketches.to_arrow())


def _generate_postings(batches: Batches) -> Batches:
    for batch in batches:
        for start, end in cuts(batch["keys"].value_lengths(), POSTINGS_BATCH_SIZE):
            yield _build_postings_batch(batch[start:end])


def _build_postings_batch(sets: pa.RecordBatch) -> pa.RecordBatch:
    keys = RaggedArray.from_arrow(sets["keys"])
    set_indices = keys.owners
    cumulative = _cumulative_sketches(keys.values << RANK_BITS)
    starts = keys.bounds[set_indices]
    positions = np.arange(len(set_indices)) - starts
    in_prefix = positions < sets["n_prefix"].to_numpy()[set_indices]
    skipped = positions * in_prefix
    full_sketches = RaggedArray.from_arrow(sets["sketch"]).values.reshape(
        -1, len(SKETCH_COLUMNS)
    )
    suffixes = (
        full_sketches[set_indices] ^ cumulative[starts] ^ cumulative[starts + skipped]
    ).view(np.int64)
    passthrough = sets.drop_columns(["keys", "n_prefix", "sketch"]).take(set_indices)
    return pa.record_batch(
        dict(zip(passthrough.schema.names, passthrough.columns, strict=True))
        | {
            "bucket": keys.values.view(np.int64),
            "in_prefix": in_prefix,
            "skipped": skipped,
        }
        | dict(zip(SKETCH_COLUMNS, suffixes.T, strict=True))
    )


def _cumulative_sketches(hashes: np.ndarray) -> np.ndarray:
    """Return XOR sketches where row ``i`` covers ``hashes[:i]``. A shingle added twice cancels out."""
    truncated = hashes >> RANK_BITS
    sketches = np.zeros((len(truncated) + 1, len(SKETCH_COLUMNS)), np.uint64)
    sketches[1:, 0] = mix64(truncated)
    sketches[
        np.arange(len(truncated)) + 1, 1 + (truncated >> 6) % len(BITMAP_COLUMNS)
    ] = np.uint64(1) << (truncated & 63)
    return np.bitwise_xor.accumulate(sketches, out=sketches)
