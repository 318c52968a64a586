"""Table-backed and folder-backed file stores, with selective reads by path."""

from __future__ import annotations

import operator
import os
from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import batched, chain
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sonolake.functions.paths import parent_folder
from sonolake.operators.scale import (
    SizedDataFrame,
    map_broadcast_chunks,
    round_up_to_core_multiple,
)
from sonolake.runtime import Batches, create_literal_df, map_batches
from sonolake.storage import Storage

# Maximum number of path ranges collected to the driver and pushed down to a scan, respectively.
MAX_FETCHED_RANGES = 4096
MAX_PATH_RANGES = 16
# Listings are repartitioned down to this depth; deeper folders are listed by their parent's task.
LISTING_LEVELS = 3
PATHS_PER_TASK = 256

# size_bytes is null for folders.
_LISTING_SCHEMA = "path string, modified timestamp_ntz, size_bytes bigint"
# A filesystem would resolve these paths, but they are never a file's canonical path.
_NON_CANONICAL_PATH_PATTERN = r"\A(?!/)|/\.{0,2}(/|\z)|\x00"
_CHECKSUM_FILE_PATTERN = r"/\.[^/]+\.crc\z"


class RowStore(NamedTuple):
    """A file store backed by a DataFrame with the ``stored_files`` schema."""

    rows: DataFrame

    def below(self, folder: str) -> DataFrame:
        """Return the files under ``folder``."""
        return self.rows.where(F.col("path").startswith(folder))

    def at(self, requested: SizedDataFrame) -> DataFrame:
        """Join a small set of distinct ``requested`` rows to their files on ``path``.

        Rows without a file are dropped. The requested rows are broadcast, and their path ranges
        are pushed down to the scan for data skipping.
        """
        join_type = "inner" if len(requested.rows.columns) > 1 else "left_semi"
        candidate_files = self.rows.where(
            build_path_range_filter(requested.rows.coalesce(1))
        )
        return candidate_files.join(requested.for_join, "path", join_type)


class FolderStore(NamedTuple):
    """A file store backed by raw files of any name or size under a fully qualified ``root``.

    Rows include a ``location``, which audio operators use to read only the byte ranges they need.
    """

    spark: SparkSession
    root: str

    def below(self, folder: str) -> DataFrame:
        """List the files under ``folder`` on the executors. ``content`` is read only if used."""
        entries = create_literal_df(
            self.spark, [{"path": folder.rstrip("/")}], _LISTING_SCHEMA
        )
        schema = to_arrow_schema(StructType.fromDDL(_LISTING_SCHEMA))
        for level in range(1, LISTING_LEVELS + 1):
            list_children = partial(
                _list_folders, self.root, schema, level == LISTING_LEVELS
            )
            entries = map_batches(entries, list_children, _LISTING_SCHEMA)
            entries = entries.repartition(round_up_to_core_multiple(entries, 1), "path")
        files = self._located(
            entries.where(~F.col("path").rlike(_CHECKSUM_FILE_PATTERN))
        )
        content = F.arrow_udf(_read_files, "binary")("location")
        return files.select(*entries.columns, content.alias("content"), "location")

    def at(self, requested: SizedDataFrame) -> DataFrame:
        """Look up the file for each distinct ``requested`` row by ``path``, without listing.

        Rows without a file are dropped.
        """
        df = requested.rows.where(
            ~F.col("path").rlike(_NON_CANONICAL_PATH_PATTERN)
        ).distinct()
        df = df.repartition(
            round_up_to_core_multiple(df, requested.n_rows / PATHS_PER_TASK)
        )
        schema = StructType(list(df.schema)).add("size_bytes", "long")
        return self._located(map_batches(df, partial(_add_sizes, self.root), schema))

    def _located(self, entries: DataFrame) -> DataFrame:
        location = F.concat(F.lit(self.root), "path")
        return entries.where("size_bytes IS NOT NULL").withColumn("location", location)


Store = RowStore | FolderStore


def read_requested_files(
    store: Store,
    requested: SizedDataFrame,
    path: str,
    reduce_files: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``reduce_files`` to only the files listed in column ``path`` of ``requested``."""
    paths = requested.rows.select(F.col(path).alias("path"))
    paths = requested.reduced_to(paths if requested.is_small else paths.distinct())
    return map_broadcast_chunks(
        paths, "path", lambda chunk: reduce_files(store.at(chunk))
    )


def build_path_range_filter(requested: DataFrame) -> Column:
    """Build a pushdown predicate that covers the ``path`` of every ``requested`` row.

    Starts with one path range per folder, or per group of consecutive folders if there are too
    many. Ranges are then merged, keeping the gaps closest to the root, which skip the most files.
    """

    def aggregate_bounds(df: DataFrame, key: Column) -> DataFrame:
        return df.groupBy(key).agg(
            F.min("low").alias("low"), F.max("high").alias("high")
        )

    paths = requested.where("path IS NOT NULL").selectExpr(
        "path AS low", "path AS high"
    )
    folder_ranges = aggregate_bounds(paths, parent_folder("low"))
    if len(ranges := folder_ranges.take(MAX_FETCHED_RANGES + 1)) > MAX_FETCHED_RANGES:
        partitioned_df = folder_ranges.repartitionByRange(MAX_FETCHED_RANGES, "low")
        ranges = aggregate_bounds(partitioned_df, F.spark_partition_id()).collect()
    lows = sorted(row.low for row in ranges)
    highs = sorted(row.high for row in ranges)
    gaps = [
        (high, low) for high, low in zip(highs, lows[1:], strict=False) if high < low
    ]
    gaps.sort(key=lambda gap: len(os.path.commonprefix(gap)))
    bounds = [
        *lows[:1],
        *chain.from_iterable(sorted(gaps[: MAX_PATH_RANGES - 1])),
        *highs[-1:],
    ]
    predicates = (F.col("path").between(low, high) for low, high in batched(bounds, 2))
    return reduce(operator.or_, predicates, F.lit(False))


def _list_folders(
    root: str, schema: pa.Schema, recursive: bool, batches: Batches
) -> Batches:
    """Expand each folder entry into its contents, passing file entries through unchanged."""
    storage = Storage()
    for batch in batches:
        yield batch.filter(batch["size_bytes"].is_valid())
        entries = (
            {"path": folder + path}
            | (
                {"modified": info.mtime_ns // 1000, "size_bytes": info.size}
                if info.is_file
                else {}
            )
            for folder in batch["path"]
            .filter(batch["size_bytes"].is_null())
            .to_pylist()
            for path, info in storage.entries(root + folder, recursive=recursive)
        )
        for chunk in batched(entries, 10_000):
            yield pa.RecordBatch.from_pylist(chunk, schema)


def _add_sizes(root: str, batches: Batches) -> Batches:
    storage = Storage()
    for batch in batches:
        sizes = [storage.size(root + path) for path in batch["path"].to_pylist()]
        yield batch.append_column("size_bytes", pa.array(sizes, pa.int64()))


def _read_files(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    storage = Storage()
    for locations in batches:
        for location in locations.to_pylist():
            yield pa.array([storage.read(location)], pa.binary())
