"""Blocking for similarity joins: co-locate items that share a bucket without enumerating pairs.

A similarity join emits *postings* for each *group* of items: the buckets that may contain a match.
Buckets can be arbitrarily skewed, and similar items share many buckets, so neither buckets nor
pairs make good units of work. Instead, each item is assigned to one *block* of bounded size, along
with the items it overlaps with most. A *cell* is a pair of blocks, or a block paired with itself,
and receives only the items that share a bucket with the other side. Each pair of items is therefore
compared in at most one cell, and a task compares a cell's two sides by matrix multiplication.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sonolake.operators.scale import broadcast_if_small, materialize
from sonolake.runtime import Batches, map_batches


class Cell(NamedTuple):
    """A row range and the indices of its left and right rows, relative to ``start``."""

    start: int
    end: int
    left: np.ndarray
    right: np.ndarray

    def pairs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the unique row pairs selected by a left-by-right mask, excluding self-pairs."""
        a, b = np.nonzero(mask)
        a, b = self.left[a], self.right[b]
        is_self_join = len(self.left) + len(self.right) > self.end - self.start
        selection = a < b if is_self_join else slice(None)
        return a[selection], b[selection]


def filter_shared_postings(postings: DataFrame, buckets: DataFrame) -> DataFrame:
    """Return the ``postings`` whose ``bucket`` occurs more than once in ``buckets``.

    Here and below, aggregates are materialized before the join, because Spark cannot otherwise
    split a skewed bucket across tasks.
    """
    shared_buckets = (
        buckets.groupBy("bucket").count().filter("count > 1").select("bucket")
    )
    return materialize(postings.join(materialize(shared_buckets), "bucket", "semi"))


def choose_pivots(postings: DataFrame, condition: Column) -> DataFrame:
    """Choose a pivot for each group and return ``(group, pivot, n_fitting)``.

    A bucket's leader is its posting with the highest ``merit``. Each of a group's buckets votes for
    its leader's group, weighted by bucket size. ``n_fitting`` counts the buckets led by the pivot
    where ``condition`` holds between the posting's columns and the leader's (struct ``other``).
    """
    leader = F.max(F.struct("merit", *postings.drop("bucket", "merit").columns))
    leaders = postings.groupBy("bucket").agg(
        leader.alias("other"), F.count("*").alias("crowd")
    )
    votes = (
        postings.join(materialize(leaders.filter("crowd > 1")), "bucket")
        .groupBy("group", F.col("other.group").alias("pivot"))
        .agg(F.sum("crowd").alias("weight"), F.count_if(condition).alias("n_fitting"))
    )
    best = votes.groupBy("group").agg(
        F.max(F.struct("weight", "pivot", "n_fitting")).alias("best")
    )
    return best.select("group", "best.pivot", "best.n_fitting")


def assign_blocks(items: DataFrame, key_cols: Sequence[str], load: Column) -> DataFrame:
    """Add a ``block`` column, salting large keys so each block's total ``load`` is about 1."""
    large_keys = (
        items.groupBy(*key_cols)
        .agg(F.ceil(F.sum(load)).alias("n_blocks"))
        .filter("n_blocks > 1")
    )
    salt = F.pmod(F.xxhash64("item"), F.coalesce("n_blocks", F.lit(1)))
    joined = items.join(broadcast_if_small(large_keys), list(key_cols), "left")
    return joined.withColumn("block", F.xxhash64(*key_cols, salt)).drop("n_blocks")


def cell_and_side() -> list[Column]:
    """Build the ``cell`` and ``side`` columns for a block pair. Side 0 means both (self-join)."""
    return [
        F.expr(
            "xxhash64(least(block, other_block), greatest(block, other_block)) AS cell"
        ),
        F.expr("int(block > other_block) - int(block < other_block) AS side"),
    ]


def map_cells(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to batches partitioned by ``cell`` and sorted by ``cell`` and ``item``."""
    partitioned = df.repartition("cell").sortWithinPartitions("cell", "item")
    return map_batches(partitioned, func, schema)


def align_batches_to_cells(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[Cell]]]:
    """Rebatch input sorted by ``cell`` so that no cell spans multiple batches."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch["cell"].to_numpy()
        last_cell_start = int(np.searchsorted(keys, keys[-1]))
        if last_cell_start or (buffered and buffered[0]["cell"][0].as_py() != keys[0]):
            yield _split_into_cells(
                pa.concat_batches([*buffered, batch[:last_cell_start]])
            )
            buffered = []
        buffered.append(batch[last_cell_start:])
    if buffered:
        yield _split_into_cells(pa.concat_batches(buffered))


def sum_neighbor_weights(
    a: np.ndarray, b: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Sum the weights of each row's neighbors in a cell, given the pairs ``(a[i], b[i])``."""
    return np.bincount(a, weights[b], len(weights)) + np.bincount(
        b, weights[a], len(weights)
    )


def _split_into_cells(batch: pa.RecordBatch) -> tuple[pa.RecordBatch, list[Cell]]:
    keys = batch["cell"].to_numpy()
    sides = batch["side"].to_numpy()
    starts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
    is_left, is_right = sides <= 0, sides >= 0
    return batch, [
        Cell(
            start,
            end,
            is_left[start:end].nonzero()[0],
            is_right[start:end].nonzero()[0],
        )
        for start, end in pairwise([0, *starts.tolist(), len(keys)])
    ]
