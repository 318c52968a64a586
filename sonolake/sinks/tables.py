"""Parquet tables with atomic commits.

Spark's built-in overwrite modes are not enough: they delete before writing, and a dynamic
partition overwrite with no new rows deletes nothing.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from contextlib import suppress
from functools import cache, partial
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sonolake.runtime import run_concurrently, create_empty_df
from sonolake.schemas import (
    LARGE_ROW_TABLES,
    FLOAT_TABLES,
    PARTITION_COLUMNS,
    SORT_COLUMNS,
    schema_of,
)
from sonolake.sinks.commits import CommitLog
from sonolake.storage import resolve_hadoop_path

WRITE_OPTIONS = {
    # The commit file marks success, so no _SUCCESS marker is needed.
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    # By default, page size is first checked after 100 rows, however large their audio payloads are.
    "parquet.page.size.row.check.min": "10",
}
LARGE_ROW_OPTIONS = {
    "compression": "zstd",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
}
FLOAT_OPTIONS = LARGE_ROW_OPTIONS | {"compression": "none"}
# Partitioned writes of large rows keep up to this many files open per task, with small buffers.
MAX_OPEN_FILES_KEY = "spark.sql.maxConcurrentOutputFileWriters"
MAX_OPEN_FILES = 128
CONCURRENT_WRITER_OPTIONS = {
    "parquet.block.size": str(2 << 20),
    "parquet.page.size": str(256 << 10),
}

Transform = Callable[[DataFrame], DataFrame]


class MicroBatch(NamedTuple):
    """Identifies a streaming micro-batch so that a table applies it only once, even on replay."""

    stream: str
    id: int


class Table:
    """A merge-on-read table made of a base snapshot and the changes committed since.

    Each change is a directory of new rows plus, for deletes, the keys of earlier rows to remove.
    Write cost therefore scales with the change, not the table. Files are never modified or
    deleted, which gives readers snapshot isolation.

    Write methods return the written rows, read back from their files.

    Args:
        initial: Returns the table's rows before the first write. Such tables are also streaming
            sources, so new rows are staged in a separate directory until they are committed.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str,
        initial: Callable[[], DataFrame] | None = None,
    ) -> None:
        self._spark = spark
        self._name = name
        self._folder = f"{root}/{name}"
        self._schema = schema_of(name)
        self._initial = initial
        self._log = CommitLog(spark, self._folder)

    @property
    def added_files(self) -> str:
        """Glob pattern matching the directories of committed new rows, for streaming reads."""
        return self._path("added", "*")

    def read(self) -> DataFrame:
        """Return the table's current rows."""
        return self._current(self._log.latest())

    def overwrite(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows``."""
        name = self._write_rows("base", rows)
        self._commit(
            lambda commit: {**commit, "base": name, "receipts": None, "changes": []}
        )
        return self._written("base", name)

    def rewrite(self, transform: Transform) -> DataFrame:
        """Overwrite the table with ``transform(current rows)``, retrying on commit conflicts."""

        def rebase(commit: dict) -> dict:
            return {**commit, **self._write_base(commit, transform), "changes": []}

        return self._written("base", self._commit(rebase)["base"])

    def compact(self, min_changes: int = 1) -> int:
        """Compact the changes into a new base snapshot if there are at least ``min_changes``.

        Concurrently committed changes are kept on top of the new base. Returns the number of
        changes compacted.
        """
        snapshot = self._log.latest()
        n_changes = len(snapshot.get("changes", []))
        if n_changes < max(min_changes, 1):
            return 0
        new_base = self._write_base(snapshot, lambda rows: rows)

        def rebase(commit: dict) -> dict:
            if commit.get("base") != snapshot.get("base"):
                return commit
            return {**commit, **new_base, "changes": commit["changes"][n_changes:]}

        return n_changes if self._commit(rebase)["base"] == new_base["base"] else 0

    def append(self, rows: DataFrame, batch: MicroBatch | None = None) -> DataFrame:
        """Append rows, skipping a streaming ``batch`` that has already been committed."""
        if (
            batch
            and self._log.latest().get("batches", {}).get(batch.stream, -1) >= batch.id
        ):
            return create_empty_df(self._spark, self._schema)
        name = self._write_rows("added", rows)
        batch_ids = {batch.stream: batch.id} if batch else {}

        def add_change(commit: dict) -> dict:
            return {
                **_with_change(commit, name),
                "batches": commit.get("batches", {}) | batch_ids,
            }

        self._commit(add_change)
        return self._written("added", name)

    def append_missing(self, rows: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Append only rows whose key has not been written before, making reruns idempotent."""

        def add_change(commit: dict) -> dict:
            missing_df = null_safe_anti_join(
                rows, self._current(commit, with_initial=False), key_cols
            )
            return _with_change(commit, self._write_rows("added", missing_df))

        return self._written("added", self._commit(add_change)["changes"][-1]["name"])

    def publish(self, rows: DataFrame, receipts: DataFrame) -> None:
        """Append rows and receipts for recordings whose receipt is not yet in the table.

        Rows are not deduplicated against existing ones. Receipts are checked within the commit,
        preserved across rewrites, and deleted when their recording's rows are replaced.
        """

        def add_change(commit: dict) -> dict:
            new_receipts, new_rows = receipts, rows
            if (existing_receipts := self._receipts(commit)) is not None:
                new_receipts = null_safe_anti_join(
                    receipts, existing_receipts, receipts.columns
                )
                if new_receipts.isEmpty():
                    return commit
                new_rows = filter_by_receipts(rows, new_receipts)
            name, receipts_name = run_concurrently(
                self._spark,
                lambda: self._write_rows("added", new_rows),
                lambda: self._write_receipts(new_receipts),
            )
            return _with_change(commit, name, receipts=receipts_name)

        self._commit(add_change)

    def replace(
        self, keys: DataFrame, rows: DataFrame, receipts: DataFrame | None = None
    ) -> DataFrame:
        """Delete all rows matching ``keys`` and insert ``rows``, which may be empty."""
        write_keys = cache(partial(self._write_keys, keys))

        def prepare_delete(commit: dict) -> dict:
            if not commit and not self._initial:
                return {}
            return {
                "key": keys.columns,
                "keys_area": "deleted",
                "keys_name": write_keys(),
            }

        name, receipts_name, _ = run_concurrently(
            self._spark,
            lambda: self._write_rows("added", rows),
            lambda: self._write_receipts(receipts),
            lambda: prepare_delete(self._log.latest()),
        )
        self._commit(
            lambda commit: _with_change(
                commit, name, receipts=receipts_name, **prepare_delete(commit)
            )
        )
        return self._written("added", name)

    def upsert(self, rows: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Insert rows, replacing existing rows that match on ``key_cols``."""
        name = self._write_rows("added", rows)
        self._commit(lambda commit: _with_upsert(commit, name, key_cols))
        return self._written("added", name)

    def update(
        self,
        values: Mapping[str, Column],
        where: Column | str = "true",
        using: DataFrame | None = None,
    ) -> DataFrame:
        """Update the rows that satisfy ``where``. The table must have a unique ``id``.

        With ``using``, only rows that join to it on ``id`` are updated, and ``values`` may refer
        to its columns. If another writer commits first, the rows are selected again.
        """

        def apply_update(commit: dict) -> dict:
            rows = select_rows_to_update(
                self._current(commit), where, using
            ).withColumns(dict(values))
            return _with_upsert(commit, self._write_rows("added", rows), ["id"])

        return self._written("added", self._commit(apply_update)["changes"][-1]["name"])

    def _commit(self, build_commit: Callable[[dict], dict]) -> dict:
        commit = self._log.commit(build_commit)
        self._reveal(commit)
        return commit

    def _reveal(self, commit: dict) -> None:
        """Move committed changes from ``pending`` to ``added``, where streams read them.

        Readers also call this, in case a writer failed after committing.
        """
        if not self._initial or not commit.get("changes"):
            return
        filesystem, pattern = resolve_hadoop_path(
            self._spark, self._path("pending", "*")
        )
        committed = {f"change={change['name']}" for change in commit["changes"]}
        for pending in (
            status.getPath() for status in filesystem.globStatus(pattern) or ()
        ):
            if pending.getName() in committed:
                _, target = resolve_hadoop_path(
                    self._spark, f"{self._folder}/added/{pending.getName()}"
                )
                filesystem.mkdirs(target.getParent())
                # A concurrent reader may have moved it already.
                with suppress(Py4JJavaError):
                    filesystem.rename(pending, target)

    def _current(self, commit: dict, *, with_initial: bool = True) -> DataFrame:
        if "base" in commit:
            base_df = self._written("base", commit["base"])
        elif self._initial and with_initial:
            base_df = self._initial()
        else:
            base_df = create_empty_df(self._spark, self._schema)
        steps = {
            change["name"]: step
            for step, change in enumerate(commit.get("changes", []), 1)
        }
        if not steps:
            return base_df
        self._reveal(commit)
        rows = base_df.selectExpr("*", "0 AS step").unionByName(
            self._scan("added", steps)
        )
        return self._surviving(rows, commit)

    def _receipts(self, commit: dict) -> DataFrame | None:
        entries = enumerate([commit, *commit.get("changes", [])])
        steps = {
            entry["receipts"]: step for step, entry in entries if entry.get("receipts")
        }
        return self._surviving(self._scan("receipts", steps), commit) if steps else None

    def _surviving(self, rows: DataFrame, commit: dict) -> DataFrame:
        """Filter out ``rows`` deleted by a change after their ``step`` (0 for the base)."""
        deletes = defaultdict(dict)
        for step, change in enumerate(commit.get("changes", []), 1):
            if "key" in change and set(change["key"]) < set(rows.columns):
                deletes[change["keys_area"], *change["key"]][change["keys_name"]] = step
        for (area, *key_cols), steps in deletes.items():
            predicates = [
                "gone.step > kept.step",
                *(f"gone.{c} = kept.{c}" for c in key_cols),
            ]
            tombstones = self._scan(area, steps).alias("gone")
            rows = rows.alias("kept").join(
                tombstones, F.expr(" AND ".join(predicates)), "left_anti"
            )
        return rows.drop("step")

    def _written(self, area: str, name: str) -> DataFrame:
        rows = self._spark.read.schema(self._schema).parquet(self._path(area, name))
        return (
            rows.selectExpr(*self._schema.names)
            if self._name in PARTITION_COLUMNS
            else rows
        )

    def _scan(self, area: str, steps: Mapping[str, int]) -> DataFrame:
        """Read several change directories in one scan, tagging each row with its ``step``."""
        fields = schema_of("output_receipts") if area == "receipts" else self._schema
        schema = StructType(list(fields)).add("change", "string")
        reader = self._spark.read.schema(schema).option(
            "basePath", f"{self._folder}/{area}"
        )
        map_entries = ", ".join(f"'{name}', {step}" for name, step in steps.items())
        return reader.parquet(*(self._path(area, name) for name in steps)).selectExpr(
            "* EXCEPT (change)", f"map({map_entries})[change] AS step"
        )

    def _write_base(self, commit: dict, transform: Transform) -> dict:
        return {
            "base": self._write_rows("base", transform(self._current(commit))),
            "receipts": self._write_receipts(self._receipts(commit)),
        }

    def _write_receipts(self, receipts: DataFrame | None) -> str | None:
        return None if receipts is None else self._write("receipts", receipts)

    def _write_rows(self, area: str, rows: DataFrame) -> str:
        rows = rows.to(self._schema)
        partition_cols = PARTITION_COLUMNS.get(self._name, ())
        if partition_cols and self._name not in LARGE_ROW_TABLES:
            # Rebalance to avoid small files while still splitting skewed partitions across tasks.
            rows = rows.hint("rebalance", *partition_cols)
        if self._name in SORT_COLUMNS:
            rows = rows.sortWithinPartitions(*SORT_COLUMNS[self._name])
        return self._write(
            "pending" if area == "added" and self._initial else area,
            rows,
            partition_cols,
        )

    def _write_keys(self, keys: DataFrame) -> str:
        return self._write(
            "deleted", keys.to(StructType([self._schema[c] for c in keys.columns]))
        )

    def _write(
        self, area: str, rows: DataFrame, partition_cols: Sequence[str] = ()
    ) -> str:
        name = uuid.uuid4().hex[:16]
        options = WRITE_OPTIONS | (FLOAT_OPTIONS if self._name in FLOAT_TABLES else {})
        options |= LARGE_ROW_OPTIONS if self._name in LARGE_ROW_TABLES else {}
        if partition_cols and self._name in LARGE_ROW_TABLES:
            _enable_concurrent_writers(self._spark)
            options |= CONCURRENT_WRITER_OPTIONS
        rows.write.options(**options).partitionBy(*partition_cols).parquet(
            self._path(area, name)
        )
        return name

    def _path(self, area: str, name: str) -> str:
        return f"{self._folder}/{area}/change={name}"


def select_rows_to_update(
    rows: DataFrame, where: Column | str, using: DataFrame | None
) -> DataFrame:
    """Join ``rows`` to ``using`` on ``id``, if given, and filter by ``where``."""
    return (rows if using is None else rows.join(using, "id")).filter(where)


def null_safe_anti_join(
    rows: DataFrame, other_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the ``rows`` with no match in ``other_df``, comparing ``key_cols`` null-safely."""
    join_condition = F.expr(
        " AND ".join(f"new.{column} <=> old.{column}" for column in key_cols)
    )
    return rows.alias("new").join(other_df.alias("old"), join_condition, "left_anti")


def filter_by_receipts(rows: DataFrame, receipts: DataFrame) -> DataFrame:
    """Filter ``rows`` to the recordings listed in ``receipts``."""
    return rows.join(receipts, ["iteration_id", "file_name"], "left_semi")


def _enable_concurrent_writers(spark: SparkSession) -> None:
    """Let tasks write to multiple partitions at once, unless the session already sets a limit.

    By default, a task first sorts its uncompressed rows by partition, which can spill to disk.
    The setting is never reverted, since that could break a write already planned with it.
    """
    if spark.conf.get(MAX_OPEN_FILES_KEY, None) is None:
        spark.conf.set(MAX_OPEN_FILES_KEY, MAX_OPEN_FILES)


def _with_change(commit: dict, name: str, **metadata: object) -> dict:
    return {
        **commit,
        "changes": [*commit.get("changes", []), {"name": name, **metadata}],
    }


def _with_upsert(commit: dict, name: str, key_cols: Sequence[str]) -> dict:
    return _with_change(
        commit, name, key=list(key_cols), keys_area="added", keys_name=name
    )
