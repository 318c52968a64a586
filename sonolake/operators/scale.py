"""Size-aware helpers for materializing, broadcasting and repartitioning DataFrames."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from threading import Thread
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from sonolake.runtime import ensure_checkpoint_dir
from sonolake.settings import CONF_PREFIX
from sonolake.sinks.tables import LARGE_ROW_OPTIONS, WRITE_OPTIONS
from sonolake.storage import resolve_hadoop_path

# Maximum broadcast size, unless overridden by ``spark.sonolake.broadcast_bytes``.
BROADCAST_THRESHOLD_BYTES = 64 << 20
# Lower bound on the chunk size limit, however low the broadcast threshold is set.
MIN_GROUP_BYTES = 4 << 10
# Stored files are under 2 GB, so with this much input per core no single file dominates the work.
EVEN_BYTES_PER_CORE = 2 << 30
# Target stored bytes per task when repartitioning, and the maximum number of tasks per core.
BYTES_PER_TASK = 64 << 20
MAX_WAVES = 64
# A shuffle into more partitions than this buffers rows in memory first and may spill to disk.
MAX_DIRECT_PARTITIONS = 200
# Number of buckets that a salted join spreads each key across.
NUM_SALT_BUCKETS = 16
# How long to wait for Spark to report observed metrics.
EVENT_WAIT_SECS = 5


class SizedDataFrame(NamedTuple):
    """A DataFrame with upper bounds on its row count and size, and whether it can be broadcast."""

    rows: DataFrame
    n_rows: int
    n_bytes: int
    is_small: bool

    @property
    def for_join(self) -> DataFrame:
        """The DataFrame, with a broadcast hint if it is small."""
        return F.broadcast(self.rows) if self.is_small else self.rows

    def reduced_to(self, rows: DataFrame) -> SizedDataFrame:
        """Wrap a subset or aggregate of this DataFrame, remeasuring only if this one is large."""
        return (
            self._replace(rows=rows) if self.is_small else materialize_with_size(rows)
        )


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage so they are computed once and survive executor loss."""
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, **metric_exprs: str
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and collect the given SQL aggregates in the same pass.

    A busy application may drop the event that reports the metrics; if so, the rows are rescanned.
    """
    aggregates = [
        F.expr(expression).alias(name) for name, expression in metric_exprs.items()
    ]
    observation, metrics = Observation(), {}
    rows = materialize(rows.observe(observation, *aggregates))
    metrics_thread = Thread(target=lambda: metrics.update(observation.get), daemon=True)
    metrics_thread.start()
    metrics_thread.join(EVENT_WAIT_SECS)
    return rows, metrics or rows.agg(*aggregates).first().asDict()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a folder under the checkpoint directory that is deleted when the application exits."""
    folder = f"{ensure_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"
    filesystem, path = resolve_hadoop_path(spark, folder)
    filesystem.mkdirs(path)
    filesystem.deleteOnExit(path)
    return folder


def stage(
    rows: DataFrame, *, bulky: bool = False, rows_per_file: int | None = None
) -> DataFrame:
    """Materialize ``rows`` as Parquet, which provides size statistics and column pruning.

    ``bulky`` rows, such as those with audio, use stronger compression and smaller row groups.
    Spark packs a limited number of files into each task, 32 by default, so ``rows_per_file`` bounds
    the rows per read task regardless of the compression ratio.
    """
    folder = f"{create_scratch_folder(rows.sparkSession, 'staged')}/rows"
    options = WRITE_OPTIONS | (LARGE_ROW_OPTIONS if bulky else {})
    options |= {"maxRecordsPerFile": rows_per_file} if rows_per_file else {}
    rows.write.options(**options).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize_with_size(rows: DataFrame) -> SizedDataFrame:
    """Materialize ``rows``, measuring the row count and size in bytes in the same pass."""
    row_size_sql = " + ".join(
        _build_size_sql(f"`{field.name}`", field.dataType) for field in rows.schema
    )
    rows, metrics = materialize_with_metrics(
        rows, n="count(*)", bytes=f"zeroifnull(sum({row_size_sql}))"
    )
    return SizedDataFrame(
        rows,
        metrics["n"],
        metrics["bytes"],
        metrics["bytes"] <= _get_broadcast_threshold(rows),
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize and measure ``rows``, adding a broadcast hint if they are small.

    Spark cannot predict the size of a join result and would start shuffling the other side.
    Data above the threshold uses a regular join, where Spark splits skewed partitions itself.
    """
    return materialize_with_size(rows).for_join


def skew_safe_join(
    rows: DataFrame,
    lookup: SizedDataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    offset: str = "offset_secs",
) -> DataFrame:
    """Join ``rows``, whose join keys may be heavily skewed, to a smaller lookup table.

    If the lookup is too large to broadcast, it is replicated and ``rows`` are salted by ``offset``.
    Salting also lets Spark split a hot key further, which it would not do if the next step grouped
    by the same key as the join.
    """
    if lookup.is_small:
        return rows.join(lookup.for_join, list(on), how)
    salted = rows.withColumn("salt", F.pmod(F.hash(offset), F.lit(NUM_SALT_BUCKETS)))
    replicated = lookup.rows.withColumn(
        "salt", F.expr(f"explode(sequence(0, {NUM_SALT_BUCKETS - 1}))")
    )
    return salted.join(replicated.hint("merge"), [*on, "salt"], how).drop("salt")


def iter_broadcast_chunks(
    table: SizedDataFrame, key: str, max_rows: float = math.inf
) -> Iterator[SizedDataFrame]:
    """Range-partition distinct rows by ``key`` into chunks measured to fit in a broadcast."""
    max_bytes = max(_get_broadcast_threshold(table.rows), MIN_GROUP_BYTES)
    size_ratio = max(table.n_bytes / max_bytes, table.n_rows / max_rows)
    if size_ratio <= 1 or table.n_rows <= 1:
        yield table._replace(is_small=True)
        return
    # Range partitions are uneven, so add some headroom.
    n_chunks = min(math.ceil(1.25 * size_ratio), table.n_rows)
    partitioned = table.rows.repartitionByRange(
        n_chunks, key, *table.rows.drop(key).columns
    )
    partitioned = stage(partitioned.withColumn("group", F.spark_partition_id()))
    for chunk_id in range(n_chunks):
        chunk = materialize_with_size(
            partitioned.filter(F.col("group") == chunk_id).drop("group")
        )
        if chunk.n_rows:
            yield from iter_broadcast_chunks(chunk, key, max_rows)


def map_broadcast_chunks(
    table: SizedDataFrame, key: str, transform: Callable[[SizedDataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to each chunk from ``iter_broadcast_chunks`` and union the results.

    Use this for joins whose other side must not be shuffled. Chunks are broadcast one at a time.
    """
    if table.is_small:
        return transform(table)
    results = (
        stage(transform(chunk), bulky=True)
        for chunk in iter_broadcast_chunks(table, key)
    )
    return reduce(DataFrame.union, results)


def repartition_small_scan(rows: DataFrame, files: DataFrame, *keys: str) -> DataFrame:
    """Repartition rows derived from ``files`` by ``keys`` if a few files could cause stragglers.

    Large scans are already well balanced and are also too expensive to shuffle. Files with a
    ``location`` column were repartitioned before they were read.
    """
    if "location" in files.columns or estimate_scan_bytes(
        files
    ) >= EVEN_BYTES_PER_CORE * _get_default_parallelism(rows):
        return rows
    return rows.repartition(estimate_num_tasks(rows, estimate_scan_bytes(files)), *keys)


def repartition_for_join(rows: DataFrame, target_tasks: float, *keys: str) -> DataFrame:
    """Repartition a join input by ``keys`` if ``target_tasks`` exceeds the shuffle partition count.

    Spark coalesces small partitions but does not split them when all are too large.
    Going above ``MAX_DIRECT_PARTITIONS`` is left to ``spark.sql.shuffle.partitions``.
    """
    n_partitions = min(math.ceil(target_tasks), MAX_DIRECT_PARTITIONS)
    if n_partitions <= int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return rows
    return rows.repartition(n_partitions, *keys)


def estimate_num_tasks(rows: DataFrame, stored_bytes: int) -> int:
    """Estimate a task count from the input size and the cluster's parallelism."""
    return round_up_to_core_multiple(
        rows,
        min(stored_bytes / BYTES_PER_TASK, MAX_WAVES * _get_default_parallelism(rows)),
    )


def round_up_to_core_multiple(rows: DataFrame, n_tasks: float) -> int:
    """Round ``n_tasks`` up to a positive multiple of the cluster's core count."""
    return _get_default_parallelism(rows) * max(
        math.ceil(n_tasks / _get_default_parallelism(rows)), 1
    )


def estimate_scan_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate, as shown by ``explain("cost")``, without reading any data."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _get_default_parallelism(rows: DataFrame) -> int:
    return rows.sparkSession.sparkContext.defaultParallelism


def _get_broadcast_threshold(rows: DataFrame) -> int:
    return int(
        rows.sparkSession.conf.get(
            f"{CONF_PREFIX}broadcast_bytes", str(BROADCAST_THRESHOLD_BYTES)
        )
    )


def _build_size_sql(value: str, kind: DataType) -> str:
    """Build SQL for a value's size in a Spark row: 8 bytes plus any variable-length data."""
    match kind:
        case StringType() | BinaryType():
            variable_size_sql = f"octet_length({value})"
        case StructType():
            variable_size_sql = " + ".join(
                _build_size_sql(f"{value}.`{f.name}`", f.dataType) for f in kind
            )
        case ArrayType():
            variable_size_sql = f"aggregate({value}, 0L, (n, x) -> n + {_build_size_sql('x', kind.elementType)})"
        case _:
            return "8L"
    return f"8L + coalesce({variable_size_sql}, 0)"
