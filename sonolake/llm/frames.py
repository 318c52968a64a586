"""DataFrame helpers shared by several operators. None of them runs Python on the executors."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sonolake.operators.scale import (
    broadcast_if_small,
    materialize,
    estimate_scan_bytes,
)

# Below this input size per core, Spark does not automatically split a scan across all cores.
UNSPLIT_BYTES_PER_CORE = 4 << 20
# Minimum input size that justifies the overhead of a separate task.
MIN_TASK_BYTES = 1 << 20


def sanitize_text(text_col: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(text_col).cast("string"), F.lit("")))


def select_id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with intermediate columns."""
    return docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        sanitize_text(text_col).alias("text"),
    )


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a small input across cores, unless its files already provide enough tasks."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    scan_bytes = estimate_scan_bytes(df)
    if not MIN_TASK_BYTES < scan_bytes < n_cores * UNSPLIT_BYTES_PER_CORE:
        return df
    n_tasks = min(n_cores, math.ceil(scan_bytes / MIN_TASK_BYTES))
    return df if len(df.inputFiles()) >= n_tasks else df.repartition(n_tasks)


def with_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], **values: Column
) -> DataFrame:
    """Add a global cumulative sum, including the current row, for each of ``values``.

    Rows are range-partitioned and materialized so that retried tasks see the same partitions.
    Each partition is summed independently, then offset by the totals of the preceding partitions.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("part", F.spark_partition_id())
    )
    preceding_window = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    running_window = (
        Window.partitionBy("part")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = partitioned.groupBy("part").agg(
        *(F.sum(v).alias(name) for name, v in values.items())
    )
    preceding_totals = F.struct(
        *(F.sum(name).over(preceding_window).alias(name) for name in values)
    )
    # Safe to broadcast: there is only one row per shuffle partition.
    offsets = F.broadcast(totals.select("part", preceding_totals.alias("before")))
    running_totals = {
        name: F.sum(value).over(running_window) + F.zeroifnull(F.col("before")[name])
        for name, value in values.items()
    }
    return (
        partitioned.join(offsets, "part")
        .withColumns(running_totals)
        .drop("part", "before")
    )


def exclude_ids(docs: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """Return the ``docs`` whose id is not in the single-column DataFrame ``ids``."""
    join_key = unused_column_name(docs)
    return docs.join(
        broadcast_if_small(ids.toDF(join_key)),
        F.col(id_col) == F.col(join_key),
        "left_anti",
    )


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per ``key``, chosen deterministically regardless of column types."""
    row = F.struct("*")
    temp_col = unused_column_name(df)
    selected_row = F.min_by(row, F.xxhash64(F.to_json(row))).alias(temp_col)
    return df.groupBy(key).agg(selected_row).select(f"{temp_col}.*")


def unused_column_name(df: DataFrame) -> str:
    """Return a name that cannot collide with a column of ``df``, even with a suffix added."""
    return "_" * (1 + max(map(len, df.columns)))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame from a SQL literal, materialized to keep it out of later plans."""
    literal = F.from_json(F.lit(json.dumps(list(rows))), f"array<struct<{schema}>>")
    return materialize(spark.range(1, numPartitions=1).select(F.inline(literal)))
