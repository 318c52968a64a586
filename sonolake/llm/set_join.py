"""Set similarity self-join that uses blocking keys to find connected components of shingle sets.

The keys are prefixes for the Jaccard join and MinHash bands for paragraphs. Both use the same
steps after key generation, which preserve all links between sets that share keys:

1. Identical sets are deduplicated into one *item*. Items with equal keys and size form a *group*.
2. Each group is paired with one pivot group. If the pair passes the filters, its members are
   verified. This connects most of a near-duplicate cluster in linear time.
3. Items that still share keys with another component are filtered and verified in block pairs.

Checking only whether a set has an earlier or later match is cheaper; see ``partner_search``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sonolake.llm import blocking, partner_search
from sonolake.llm.batches import rebatch_by_bytes
from sonolake.llm.components import (
    connected_components,
    find_local_roots,
    with_component,
)
from sonolake.llm.words import RaggedArray, mix64, shingle_sets
from sonolake.operators.scale import broadcast_if_small, materialize, stage
from sonolake.runtime import Batches, create_empty_df

SIGNATURE_SCHEMA = "size int, fingerprint binary, keys array<bigint>"
# Approximate block size limits, in items and in shingles; whichever is reached first applies.
BLOCK_ITEMS = 1024
BLOCK_SHINGLES = 1 << 19
# Number of item-by-shingle matrix entries multiplied per chunk.
MATRIX_ENTRIES = 1 << 22


@dataclass(frozen=True)
class Similarity:
    """Texts are similar if the Jaccard index of their shingle sets is at least ``threshold``."""

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                f"Shingles need a word and the threshold must be in (0, 1]: {self}"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as ``(numerator, denominator)``, to avoid rounding errors at the boundary."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()


def signature_columns(sets: RaggedArray, keys: RaggedArray) -> dict[str, pa.Array]:
    """Build the ``SIGNATURE_SCHEMA`` columns. The fingerprint is a 128-bit hash of the whole set."""
    sums = np.stack(
        (sets.sums(), RaggedArray(mix64(sets.values), sets.bounds).sums()), axis=1
    ).tobytes()
    fingerprints = pa.Array.from_buffers(
        pa.binary(16), len(sets), [None, pa.py_buffer(sums)]
    )
    return {
        "size": pa.array(sets.sizes, pa.int32()),
        "fingerprint": fingerprints.cast(pa.binary()),
        "keys": keys.to_arrow(),
    }


class SetJoin:
    """A similarity self-join that computes connected components or link counts from its candidates.

    Args:
        signatures: Materialized ``item`` and ``SIGNATURE_SCHEMA`` columns of the non-empty sets.
        add_text: Adds the ``text`` column to a DataFrame with an ``item`` column.
        prefix_overlap: The number of keys that similar sets must share, if the keys are prefixes
            under a global ordering. Enables count and positional filters on top of the size filter.
    """

    def __init__(
        self,
        signatures: DataFrame,
        add_text: Callable[[DataFrame], DataFrame],
        similarity: Similarity,
        prefix_overlap: int | None = None,
    ) -> None:
        self._signatures = signatures
        self._add_text = add_text
        self._similarity = similarity
        self._overlap = prefix_overlap
        num, denom = similarity.ratio
        self._needed = (
            f"least({prefix_overlap or 1}, (size * {num}L + {denom - 1}) DIV {denom})"
        )

    @cached_property
    def _sets(self) -> DataFrame:
        keys_hash = F.xxhash64("keys").alias("all_keys")
        grouped = self._signatures.groupBy("size", keys_hash, "fingerprint")
        return materialize(
            grouped.agg(F.min("item").alias("item"), F.count("*").alias("n_copies"))
        )

    @cached_property
    def _postings(self) -> DataFrame:
        return _postings(self._signatures, self._similarity, self._overlap)

    @cached_property
    def _members(self) -> DataFrame:
        return _members(self._sets, self._postings, self._needed)

    def components(self) -> DataFrame:
        """Return ``(item, component)`` for every item connected to an item with a smaller id."""
        canonical = self._sets.filter("n_copies > 1").selectExpr(
            "fingerprint", "item AS b"
        )
        duplicate_links = self._signatures.join(canonical, "fingerprint").selectExpr(
            "item AS a", "b"
        )
        pivot_links = self._verify(
            _assign_pivot_cells(self._members), _find_spanning_links, "a long, b long"
        )
        initial = connected_components(duplicate_links.union(pivot_links))
        cells = _assign_cross_component_cells(
            self._members, self._postings, initial, self._needed
        )
        return connected_components(
            self._verify(cells, _find_spanning_links, "a long, b long").union(initial)
        )

    def link_counts(self) -> DataFrame:
        """Return ``(item, n_links)`` for each signature. Item ids must be unique.

        Every link has to be verified, so the cost is quadratic in the size of a cluster.
        """
        no_components = create_empty_df(
            self._sets.sparkSession, "item long, component long"
        )
        cells = _assign_cross_component_cells(
            self._members, self._postings, no_components, self._needed
        )
        weighted_cells = cells.join(self._sets.select("item", "n_copies"), "item")
        partial_counts = self._verify(
            weighted_cells, _count_neighbors, "item long, n_near long"
        )
        neighbor_counts = partial_counts.groupBy("item").agg(
            F.sum("n_near").alias("n_near")
        )
        totals = self._sets.join(neighbor_counts, "item", "left").selectExpr(
            "fingerprint", "n_copies - 1 + zeroifnull(n_near) AS n_links"
        )
        return self._signatures.join(totals, "fingerprint").select("item", "n_links")

    def repeats(self, order_col: str) -> DataFrame:
        """Return the signatures that directly match one with a different ``order_col`` value.

        ``is_first`` is true if no match has a smaller value. One match with a smaller value decides
        both conditions, and most of a cluster finds one among a few bucket heads. Only the remaining
        sets need a full search. The signatures must have an ``n_prefix`` column: the first
        ``n_prefix`` keys are prefix keys, and the rest are MinHash bands.
        """
        ratio = self._similarity.ratio
        range_aggs = [F.min("low").alias("low"), F.max("high").alias("high")]
        sets = stage(
            self._signatures.withColumns(
                {"low": F.col(order_col), "high": F.col(order_col)}
            )
            .groupBy("fingerprint", "size", "keys", "n_prefix")
            .agg(
                F.min("item").alias("item"), F.count("*").alias("n_copies"), *range_aggs
            )
        )
        ranges = sets.select("item", "low", "high")
        texts = stage(
            partner_search.with_sketch(
                self._fetch(ranges), self._similarity.shingle_words
            )
        )

        def add_staged_text(cells: DataFrame) -> DataFrame:
            return texts.join(broadcast_if_small(cells), "item")

        def compute_neighbor_ranges(pairs: DataFrame) -> DataFrame:
            cells = _assign_pivot_cells(stage(pairs))
            return self._verify(
                cells,
                _aggregate_neighbor_ranges,
                ranges.schema.toDDL(),
                add_staged_text,
            )

        sketches = texts.select("item", "sketch")
        postings = partner_search.build_shared_postings(
            sets.drop("fingerprint"), sketches, ratio
        )
        heads = partner_search.select_bucket_heads(postings)
        known = create_empty_df(ranges.sparkSession, ranges.schema)
        if heads.n_rows:
            head_ranges = compute_neighbor_ranges(
                partner_search.find_likely_candidates(postings, heads, ratio)
            )
            known = broadcast_if_small(head_ranges.groupBy("item").agg(*range_aggs))
        verified = known.union(
            compute_neighbor_ranges(
                partner_search.find_remaining_candidates(postings, known, ratio)
            )
        )
        repeated = (
            verified.unionByName(
                sets.select(*ranges.columns, "fingerprint"), allowMissingColumns=True
            )
            .groupBy("item")
            .agg(F.max("fingerprint").alias("fingerprint"), *range_aggs)
            .filter("low < high")
        )
        matched = self._signatures.join(
            stage(repeated.select("fingerprint", "low")), "fingerprint"
        )
        return matched.withColumn("is_first", F.col(order_col) == F.col("low")).drop(
            "low"
        )

    def _verify(
        self,
        candidates: DataFrame,
        verify_fn: Callable,
        columns: str,
        fetch_text: Callable | None = None,
    ) -> DataFrame:
        rows = (fetch_text or self._fetch)(candidates)
        return blocking.map_cells(rows, partial(verify_fn, self._similarity), columns)

    def _fetch(self, items: DataFrame) -> DataFrame:
        return self._add_text(items).select(*items.columns, "text")


def _postings(
    signatures: DataFrame, similarity: Similarity, overlap: int | None
) -> DataFrame:
    """Return one row per group and shared key; ``reach`` is the largest set size it can match.

    Keys before the first one that two prefixes share are not in the intersection, so the later a
    key's position, the smaller a matching set must be.
    """
    num, denom = similarity.ratio
    n_skipped = f"greatest(position - {overlap - 1}, 0)" if overlap else "0"
    groups = signatures.groupBy("size", "keys").agg(
        F.min("item").alias("group"), F.count("*").alias("n_copies")
    )
    postings = groups.select(
        "*", F.posexplode("keys").alias("position", "bucket")
    ).selectExpr(
        "bucket",
        "group",
        "size",
        f"(size - {n_skipped}) * {num + denom}L DIV {num} - size AS reach",
        # A cluster's best representative has the fewest rare shingles or, for bands, most duplicates.
        "-position AS merit" if overlap else "n_copies AS merit",
    )
    return blocking.filter_shared_postings(
        postings, signatures.selectExpr("explode(keys) AS bucket")
    )


def _members(sets: DataFrame, postings: DataFrame, needed: str) -> DataFrame:
    """Return the items that may have a match, with their ``group``, ``pivot`` and ``guide``.

    An item is first compared with its guide: the pivot if the two groups pass the filters,
    otherwise the first item of its own group.
    """
    groups = sets.groupBy("size", "all_keys").agg(
        F.min("item").alias("group"), F.count("*").alias("n_items")
    )
    pivots = blocking.choose_pivots(postings, _size_filter())
    return materialize(
        sets.join(
            materialize(groups.filter("n_items > 1")), ["size", "all_keys"], "left"
        )
        .withColumn("group", F.coalesce("group", "item"))
        .join(materialize(pivots), "group", "left")
        .filter("n_items IS NOT NULL OR pivot IS NOT NULL")
        .selectExpr(
            "item",
            "size",
            "group",
            "coalesce(pivot, group) AS pivot",
            f"if(n_fitting >= {needed}, pivot, group) AS guide",
        )
    )


def _assign_pivot_cells(members: DataFrame) -> DataFrame:
    """Assign items to comparison cells by ``guide``, and add the guide to each of its cells."""
    blocked_items = blocking.assign_blocks(
        members.filter("item != guide"), ["guide"], _item_load()
    )
    item_and_guide = "explode(array(item, guide)) AS item"
    return blocked_items.selectExpr(
        "block AS cell", "0 AS side", item_and_guide
    ).distinct()


def _assign_cross_component_cells(
    members: DataFrame, postings: DataFrame, components: DataFrame, needed: str
) -> DataFrame:
    """Assign comparison cells covering all pairs that pass the filters and are not yet connected.

    Most of a cluster falls into blocks of one and the same component, which are never compared.
    """
    items = with_component(members, components, "item", "component")
    items = with_component(items, components, "pivot", "home")
    items = materialize(items.withColumn("is_inside", F.expr("component = home")))
    items = blocking.assign_blocks(items, ["home", "is_inside"], _item_load())
    # The min and max component ids are equal if and only if there is a single component.
    items = items.withColumns({"low": F.col("component"), "high": F.col("component")})
    spans_components = "least(low, other.low) < greatest(high, other.high)"
    return _assign_cells(
        items, postings, needed, spans_components, low="min", high="max"
    ).drop("low", "high")


def _assign_cells(
    items: DataFrame, postings: DataFrame, needed: str, condition: str, **agg_funcs: str
) -> DataFrame:
    """Assign ``items`` to a cell with each ``other`` block that passes the filters and ``condition``.

    The condition must be symmetric. It reads the columns named in ``agg_funcs``, each aggregated
    with min or max over a group's items, and over the other block's items in the bucket.
    """
    agg_exprs = [f"{func}({name}) AS {name}" for name, func in agg_funcs.items()]
    group_stats = items.groupBy("group", "block").agg(*map(F.expr, agg_exprs))
    block_postings = materialize(
        postings.drop("merit").join(materialize(group_stats), "group")
    )
    stats_expr = (
        f"struct(block, min(size) AS size, max(reach) AS reach, {', '.join(agg_exprs)})"
    )
    blocks = (
        block_postings.groupBy("bucket", "block")
        .agg(F.expr(stats_expr).alias("other"))
        .drop("block")
    )
    block_pairs = (
        block_postings.join(materialize(blocks), "bucket")
        .filter(_size_filter() & F.expr(condition))
        .groupBy("group", "block", "size", F.col("other.block").alias("other_block"))
        .agg(F.count("*").alias("n_shared"))
        .filter(f"n_shared >= {needed}")
        .select("group", "block", "other_block")
    )
    assignments = items.join(block_pairs, ["group", "block"])
    return assignments.select(*blocking.cell_and_side(), "item", *agg_funcs)


def _size_filter() -> Column:
    return F.expr("size <= other.reach AND other.size <= reach")


def _item_load() -> Column:
    return F.greatest(F.col("size") / BLOCK_SHINGLES, F.lit(1 / BLOCK_ITEMS))


def _find_spanning_links(similarity: Similarity, batches: Batches) -> Batches:
    """Yield at most one link per item in each cell, preserving the connected components."""
    for rows, cells in _shingle_cells(similarity, batches):
        items = rows["item"].to_numpy()
        roots = np.arange(len(rows))
        for (start, end, *_), a, b in _find_similar_pairs(similarity, rows, cells):
            roots[start:end] = start + find_local_roots(a, b, end - start)
        is_linked = items != items[roots]
        yield pa.record_batch({"a": items[is_linked], "b": items[roots[is_linked]]})


def _count_neighbors(similarity: Similarity, batches: Batches) -> Batches:
    """Count each item's neighbors within a cell, including their exact duplicates."""
    for rows, cells in _shingle_cells(similarity, batches):
        n_copies = rows["n_copies"].to_numpy()
        n_neighbors = np.zeros(len(rows), np.int64)
        for (start, end, *_), a, b in _find_similar_pairs(similarity, rows, cells):
            n_neighbors[start:end] = blocking.sum_neighbor_weights(
                a, b, n_copies[start:end]
            )
        yield pa.record_batch({"item": rows["item"], "n_near": n_neighbors})


def _aggregate_neighbor_ranges(similarity: Similarity, batches: Batches) -> Batches:
    """Yield the minimum ``low`` and maximum ``high`` over each item and its neighbors in a cell."""
    for rows, cells in _shingle_cells(similarity, batches):
        item_low = rows["low"].to_numpy()
        item_high = rows["high"].to_numpy()
        low, high = item_low.copy(), item_high.copy()
        for cell, a, b in _find_similar_pairs(similarity, rows, cells):
            items = cell.start + np.append(a, b)
            neighbors = cell.start + np.append(b, a)
            np.minimum.at(low, items, item_low[neighbors])
            np.maximum.at(high, items, item_high[neighbors])
        yield pa.record_batch({"item": rows["item"], "low": low, "high": high})


def _shingle_cells(
    similarity: Similarity, batches: Batches
) -> Iterator[tuple[pa.RecordBatch, list[blocking.Cell]]]:
    return blocking.align_batches_to_cells(
        rows.drop_columns("text").append_column(
            "shingles", shingle_sets(rows["text"], similarity.shingle_words).to_arrow()
        )
        for rows in rebatch_by_bytes(batches)
    )


def _find_similar_pairs(
    similarity: Similarity, rows: pa.RecordBatch, cells: list[blocking.Cell]
) -> Iterator[tuple[blocking.Cell, np.ndarray, np.ndarray]]:
    """Yield each cell with the row pairs whose exact Jaccard index meets the threshold."""
    (num, denom), sets = similarity.ratio, RaggedArray.from_arrow(rows["shingles"])
    for cell in cells:
        cell_sets = sets.part(cell.start, cell.end)
        overlaps = _intersection_sizes(cell_sets, cell.left, cell.right)
        sizes = np.maximum(cell_sets.sizes, 1) * num
        is_similar = (
            overlaps * (num + denom) >= sizes[cell.left, None] + sizes[cell.right]
        )
        yield cell, *cell.pairs(is_similar)


def _intersection_sizes(
    sets: RaggedArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the ``left`` by ``right`` matrix of intersection sizes. Not valid for self-pairs."""
    order = np.argsort(sets.values)
    values = sets.values[order]
    equals_previous = np.concatenate(([False], values[1:] == values[:-1], [False]))[
        : len(values) + 1
    ]
    # A shingle that occurs in only one set is in no intersection, so it needs no matrix column.
    is_shared = equals_previous[:-1] | equals_previous[1:]
    rows = sets.owners[order[is_shared]]
    columns = np.cumsum(~equals_previous[:-1][is_shared]) - 1
    n_columns = columns.max(initial=-1) + 1
    chunk_size = max(MATRIX_ENTRIES // len(sets), 1)
    overlaps = np.zeros((len(left), len(right)))
    for start in range(0, n_columns, chunk_size):
        entries = slice(*np.searchsorted(columns, (start, start + chunk_size)))
        incidence = np.zeros(
            (len(sets), min(chunk_size, n_columns - start)), np.float32
        )
        incidence[rows[entries], columns[entries] - start] = 1
        overlaps += incidence[left] @ incidence[right].T
    return overlaps
