"""Find near-duplicate embeddings with Euclidean p-stable LSH (Datar et al., SoCG 2004).

Unit vectors with cosine similarity ``c`` are at distance ``sqrt(2 - 2c)``. Each hash table projects
them onto random Gaussian directions and quantizes the results; vectors that agree on every value
share a bucket. Candidates that collide in any table are verified by exact cosine similarity.
"""

from __future__ import annotations

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sonolake.llm import blocking
from sonolake.llm.components import (
    connected_components,
    find_local_roots,
    with_component,
)
from sonolake.llm.words import RaggedArray, mix64
from sonolake.operators.scale import materialize
from sonolake.runtime import Batches, map_batches

# Quantization bin width, as a multiple of the Euclidean distance at the similarity threshold.
BUCKET_WIDTH = 5
MAX_PROJECTIONS = 24
BLOCK_VECTORS = 1024
HASH_BATCH_SIZE = 2048


class LshParams(NamedTuple):
    """LSH parameters: bin ``width``, ``projections`` per table, and number of hash ``tables``."""

    width: float
    projections: int
    tables: int

    @classmethod
    def tuned(cls, threshold: float, recall: float, n_vectors: int) -> LshParams:
        """Choose enough projections to limit false positives, then enough tables for ``recall``."""
        distance = math.sqrt(max(2 - 2 * threshold, 1e-6))
        width = BUCKET_WIDTH * distance
        p_near, p_far = (
            _collision_probability(width / d) for d in (distance, math.sqrt(2))
        )
        # Aim for each vector to collide with an orthogonal one in only one table in a hundred.
        projections = min(
            math.ceil(math.log(100 * max(n_vectors, 1), 1 / p_far)), MAX_PROJECTIONS
        )
        tables = math.ceil(math.log1p(-recall) / math.log1p(-(p_near**projections)))
        return cls(width, projections, tables)


def embedding_components(
    vectors: DataFrame,
    threshold: float = 0.98,
    *,
    recall: float = 0.999,
    seed: int = 0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = "label",
) -> DataFrame:
    """Cluster near-duplicate vectors and return ``(vec_id, n_links, component_id, kept)`` per id.

    Vectors with the same label (or any two, if ``label_col`` is None) are linked when their
    double-precision cosine similarity is at least ``threshold``. Pairs at the threshold are found
    with probability ``recall``, closer pairs with higher probability, and identical vectors always.
    Pairs below the threshold are never linked. ``n_links`` counts the other directly linked ids,
    ``component_id`` is the smallest id in the connected component, and ``kept`` marks that vector.

    A row is never linked if its id, label or vector is null, or if its vector is empty, all zeros
    or has a null or non-finite element. Vectors of different dimensions are not compared. For
    duplicate ids, the first valid vector in sort order is used. Other columns are ignored, and
    empty input produces an empty result.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("The threshold must be in (0, 1] and the recall in (0, 1)")
    deduplicated = _deduplicate_vectors(vectors, id_col, vector_col, label_col)
    # Hash and compare identical vectors only once, using their count as the weight.
    items = materialize(
        deduplicated.filter("vector IS NOT NULL")
        .groupBy("scope", "vector")
        .agg(F.min("vec_id").alias("item"), F.count("*").alias("weight"))
    )
    max_scope_size = items.groupBy("scope").count().agg(F.max("count")).first()[0] or 0
    hash_func = partial(
        _hash_vectors, LshParams.tuned(threshold, recall, max_scope_size), seed
    )
    hashed = materialize(
        map_batches(items, hash_func, "group long, buckets array<bigint>")
    )
    postings = hashed.selectExpr("explode(buckets) AS bucket", "group", "0 AS merit")
    assignments = _assign_cells(blocking.filter_shared_postings(postings, postings))
    cell_vectors = assignments.join(items, "item").withColumn(
        "cell", F.xxhash64("cell", "scope")
    )
    links = materialize(
        blocking.map_cells(
            cell_vectors,
            partial(_compare_vectors, threshold),
            "a long, b long, n_near long",
        )
    )
    components = connected_components(links)
    degrees = links.groupBy(F.col("a").alias("item")).agg(
        F.sum("n_near").alias("n_near")
    )
    results = with_component(
        items.join(degrees, "item", "left"), components, "item", "component"
    )
    return deduplicated.join(results, ["scope", "vector"], "left").selectExpr(
        "vec_id",
        "zeroifnull(weight - 1) + zeroifnull(n_near) AS n_links",
        "coalesce(component, vec_id) AS component_id",
        "coalesce(component = vec_id, true) AS kept",
    )


def _deduplicate_vectors(
    rows: DataFrame, id_col: str, vector_col: str, label_col: str | None
) -> DataFrame:
    """Return each id's valid ``vector``, if any, and a ``scope`` hash of label and dimension."""
    input_df = rows.select(
        F.col(id_col).cast("long").alias("vec_id"),
        F.col(vector_col).cast("array<double>").alias("vector"),
        (F.col(label_col) if label_col else F.lit(0)).alias("label"),
    )
    is_valid = F.expr(
        """vec_id IS NOT NULL AND label IS NOT NULL AND exists(vector, x -> x != 0)
           AND forall(vector, x -> abs(x) < double('inf'))"""
    )
    entry = F.struct("vector", F.xxhash64("label", F.size("vector")).alias("scope"))
    deduplicated = input_df.groupBy("vec_id").agg(
        F.min(F.when(is_valid, entry)).alias("first")
    )
    return materialize(deduplicated.select("vec_id", "first.*"))


def _assign_cells(postings: DataFrame) -> DataFrame:
    """Return ``(cell, side, item)`` so each colliding pair is compared in exactly one cell."""
    pivots = materialize(
        blocking.choose_pivots(postings, F.lit(True)).toDF("item", "pivot", "n")
    )
    item_blocks = blocking.assign_blocks(pivots, ["pivot"], F.lit(1 / BLOCK_VECTORS))
    block_postings = postings.join(item_blocks, F.expr("group = item")).select(
        "bucket", "item", "block"
    )
    block_postings = materialize(block_postings)
    block_counts = block_postings.groupBy(
        "bucket", F.col("block").alias("other_block")
    ).count()
    candidates = block_postings.join(materialize(block_counts), "bucket").filter(
        "block != other_block OR count > 1"
    )
    return candidates.select(*blocking.cell_and_side(), "item").distinct()


def _collision_probability(width_ratio: float) -> float:
    """Return one projection's collision probability, given the ratio of bin width to distance."""
    p_within_width = math.erf(width_ratio / math.sqrt(2))
    return (
        p_within_width
        + math.sqrt(2 / math.pi) * math.expm1(-(width_ratio**2) / 2) / width_ratio
    )


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    # Rescale first to avoid overflow or underflow when squaring.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _hash_vectors(hashing: LshParams, seed: int, batches: Batches) -> Batches:
    shape = (hashing.tables, hashing.projections)
    for batch in batches:
        dims = batch["vector"].value_lengths().to_numpy()
        for dim in np.unique(dims):
            rng = np.random.default_rng(seed)
            directions = rng.standard_normal((dim, math.prod(shape))) / hashing.width
            offsets = rng.random(shape)
            multipliers = rng.integers(1 << 63, size=shape)
            same_dim_rows = batch.filter(dims == dim)
            for start in range(0, len(same_dim_rows), HASH_BATCH_SIZE):
                chunk = same_dim_rows[start : start + HASH_BATCH_SIZE]
                unit_vectors = _normalize_rows(
                    chunk["vector"].flatten().to_numpy().reshape(-1, dim)
                )
                bins = np.floor(
                    (unit_vectors @ directions).reshape(-1, *shape) + offsets
                ).astype(np.int64)
                # Map bins to odd numbers so that bin zero still hashes differently in each table.
                keys = ((2 * bins + 1) * multipliers).sum(axis=2) + chunk[
                    "scope"
                ].to_numpy()[:, None]
                bounds = np.arange(len(chunk) + 1) * hashing.tables
                buckets = RaggedArray(mix64(keys.view(np.uint64)).ravel(), bounds)
                yield pa.record_batch(
                    {"group": chunk["item"], "buckets": buckets.to_arrow()}
                )


def _compare_vectors(threshold: float, batches: Batches) -> Batches:
    """Yield, per cell, each matched vector's link to its local root and total neighbor weight."""
    for batch, cells in blocking.align_batches_to_cells(batches):
        vectors = RaggedArray.from_arrow(batch["vector"])
        weights = batch["weight"].to_numpy()
        roots = np.arange(len(batch))
        n_near = np.zeros(len(batch), np.int64)
        for cell in cells:
            start, end = cell.start, cell.end
            unit_vectors = _normalize_rows(
                vectors.part(start, end).values.reshape(end - start, -1)
            )
            a, b = cell.pairs(
                unit_vectors[cell.left] @ unit_vectors[cell.right].T >= threshold
            )
            if len(a):
                n_near[start:end] = blocking.sum_neighbor_weights(
                    a, b, weights[start:end]
                )
                roots[start:end] = start + find_local_roots(a, b, end - start)
        items = batch["item"].to_numpy()
        is_linked = n_near > 0
        links = {
            "a": items[is_linked],
            "b": items[roots[is_linked]],
            "n_near": n_near[is_linked],
        }
        yield pa.record_batch(links)
