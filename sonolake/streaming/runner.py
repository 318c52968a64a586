"""Run checkpointed streaming queries that restart without data loss or duplicates."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sonolake.functions.numbers import normalize_double
from sonolake.lake import Lake
from sonolake.runtime import Batches, is_local_mode
from sonolake.sinks.tables import MicroBatch

# Late rows always count (no watermark), so state is never evicted and must be stored on disk.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def run_stream(
    lake: Lake,
    stream_name: str,
    stream_df: DataFrame,
    on_batch: Callable[[DataFrame, MicroBatch], object],
) -> None:
    """Call ``on_batch`` for each micro-batch of ``stream_df``; aggregations emit only updated rows.

    Offsets and state are checkpointed in the lake's output under ``stream_name``. The last batch
    may be replayed after a restart, so ``on_batch`` must be idempotent: it must replace rows or
    append them with the ``MicroBatch``. Returns once all available data is processed, unless
    ``stream_interval_secs`` is set.
    """
    interval = lake.settings.stream_interval_secs
    trigger = (
        {"processingTime": f"{interval} seconds"}
        if interval
        else {"availableNow": True}
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        on_batch(batch_df, MicroBatch(stream_name, batch_id))

    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with _stream_defaults(lake.spark):
        query = writer.start(checkpointLocation=f"{lake.output}/streams/{stream_name}")
    try:
        query.awaitTermination()
    finally:
        query.stop()


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Deduplicate a stream on all columns, emitting the first occurrence of each row.

    Unlike a batch job, a stream would shuffle every duplicate of a row to the single task that
    holds its state. To limit that skew, each Arrow batch is deduplicated before the shuffle.
    """

    def deduplicate_batches(batches: Batches) -> Batches:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    normalized_cols = {
        name: normalize_double(name)
        for name, dtype in stream_df.dtypes
        if dtype == "double"
    }
    return (
        stream_df.mapInArrow(deduplicate_batches, stream_df.schema)
        .withColumns(normalized_cols)
        .dropDuplicates()
    )


def upsert_streaming_totals(
    lake: Lake, table_name: str, totals_df: DataFrame, key_cols: list[str]
) -> DataFrame:
    """Sync a table with a streaming aggregation by upserting each micro-batch's updated rows."""
    run_stream(
        lake,
        table_name,
        totals_df,
        lambda updates_df, _: lake.table(table_name).upsert(updates_df, key_cols),
    )
    return lake.read(table_name)


@contextmanager
def _stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs, which a query copies when it starts."""
    conf = dict(_ROCKSDB_STATE_CONF)
    if is_local_mode(spark):
        conf["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in conf if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, conf[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
