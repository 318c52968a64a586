"""Atomic, exactly-once writes to a relational table from parallel Spark tasks."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager, suppress
from functools import cached_property
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sonolake.operators.scale import materialize, materialize_with_size
from sonolake.runtime import create_empty_df
from sonolake.schemas import schema_of
from sonolake.sinks.tables import (
    MicroBatch,
    Transform,
    filter_by_receipts,
    select_rows_to_update,
    null_safe_anti_join,
)
from sonolake.sources.database import Database, fetch_first_row
from sonolake.sources.tables import conform_to_schema

# String type for tables created here. Some databases would otherwise default to a LOB type.
TEXT_TYPE = "VARCHAR(32672)"
ROWS_PER_STATEMENT = 10_000
MAX_UPDATE_ATTEMPTS = 5


class _StagedRows(NamedTuple):
    table: str
    rows: DataFrame
    n_rows: int


class DatabaseTable:
    """A relational table with a write API modelled on ``sinks.tables.Table``.

    Spark commits each task separately and may retry a task that has already committed. Tasks
    therefore write numbered rows to a staging table, and a single transaction deduplicates them
    and applies them to the target table. Parallelism is capped at the database's connection limit.
    """

    def __init__(self, spark: SparkSession, database: Database, name: str) -> None:
        self._spark = spark
        self._database = database
        self._name = name
        self._target = database.name_of(name)
        self._schema = schema_of(name)

    def create_if_missing(self) -> None:
        """Create the table from its declared schema if it does not exist."""
        db_columns = [self._database.name_of(name) for name in self._schema.names]
        empty_df = create_empty_df(self._spark, self._schema).toDF(*db_columns)
        text_ddl = [
            f"`{name}` {TEXT_TYPE}"
            for name, dtype in empty_df.dtypes
            if dtype == "string"
        ]
        options = {"createTableColumnTypes": ", ".join(text_ddl)} if text_ddl else {}
        self._write(empty_df, self._target, **options)

    def read(self) -> DataFrame:
        """Return the table's current rows."""
        return conform_to_schema(
            self._database.read(self._spark, self._name), self._name
        )

    def rewrite(self, transform: Transform) -> DataFrame:
        """Overwrite the table with ``transform(current rows)``. Unsafe with concurrent writers."""
        with self._insertion(transform(self.read())) as (insert_sql, rows):
            self._execute(f"DELETE FROM {self._target}", insert_sql)
        return rows

    def append(self, rows: DataFrame, batch: MicroBatch | None = None) -> DataFrame:
        """Append rows. A streaming ``batch`` may be replayed, so it replaces identical rows."""
        if batch:
            return self.replace(rows.to(self._schema), rows)
        with self._insertion(rows) as (insert_sql, rows):
            self._execute(insert_sql)
        return rows

    def publish(self, rows: DataFrame, receipts: DataFrame) -> None:
        """Insert rows and receipts for recordings whose receipt is not in ``output_receipts``.

        Both inserts share one transaction, which violates the receipts' primary key if a
        concurrent writer commits the same receipt first.
        """
        receipts_table = self._ledger()
        while (
            new_receipts := materialize_with_size(
                null_safe_anti_join(receipts, receipts_table.read(), receipts.columns)
            )
        ).n_rows:
            with (
                receipts_table._insertion(new_receipts.rows) as (
                    insert_receipts_sql,
                    _,
                ),
                self._insertion(filter_by_receipts(rows, new_receipts.for_join)) as (
                    insert_sql,
                    _,
                ),
            ):
                try:
                    return self._execute(insert_receipts_sql, insert_sql)
                except Py4JJavaError:
                    if new_receipts.rows.intersect(receipts_table.read()).isEmpty():
                        raise

    def load(self, rows: DataFrame) -> None:
        """Bulk load ``rows`` so each occurs as often as in the input, leaving other rows intact.

        Intended for loads too large for one transaction. Tasks append directly to the target, so
        rows become visible incrementally and an interrupted load resumes with the missing rows.
        Duplicates from task retries are removed at the end.
        """
        rows = rows.to(self._schema)
        was_empty = self._count(self._target) == 0
        missing_df = rows if was_empty else materialize(rows.exceptAll(self.read()))
        self._write(
            missing_df.toDF(*map(self._database.name_of, rows.columns)), self._target
        )
        if was_empty and self._count(self._target) == rows.count():
            return
        duplicates = materialize_with_size(self.read().exceptAll(rows).intersect(rows))
        if duplicates.n_rows:
            self.replace(
                duplicates.rows,
                rows.join(duplicates.for_join, rows.columns, "left_semi"),
            )

    def replace(
        self, keys: DataFrame, rows: DataFrame, receipts: DataFrame | None = None
    ) -> DataFrame:
        """Delete all rows matching ``keys`` and insert ``rows``, which may be empty."""
        is_keyed_by_recording = set(keys.columns) <= {"iteration_id", "file_name"}
        with ExitStack() as stack:
            delete_sql = stack.enter_context(self._deletion(keys))
            insert_sql, rows = stack.enter_context(self._insertion(rows))
            statements = [delete_sql, insert_sql]
            if self._name == "model_outputs" and is_keyed_by_recording:
                receipts_table = self._ledger()
                statements.insert(
                    0, stack.enter_context(receipts_table._deletion(keys))
                )
                if receipts is not None:
                    statements.insert(
                        1, stack.enter_context(receipts_table._insertion(receipts))[0]
                    )
            self._execute(*statements)
        return rows

    def update(
        self,
        values: Mapping[str, Column],
        where: Column | str = "true",
        using: DataFrame | None = None,
    ) -> DataFrame:
        """Update the rows that satisfy ``where`` and, if ``using`` is given, join to it.

        Uses optimistic concurrency: if another writer changes these columns after the rows are
        selected, the update is retried. Returns the ``id`` and new values of the updated rows.
        """
        for _ in range(MAX_UPDATE_ATTEMPTS):
            new_values = [value.alias(f"new_{name}") for name, value in values.items()]
            rows = select_rows_to_update(self.read(), where, using).select(
                "id", *values, *new_values
            )
            with (
                self._stage(rows, ["id", *values, *values]) as staged,
                self._database.transaction(self._spark) as statement,
            ):
                if (
                    statement.executeLargeUpdate(self._update_sql(staged, values))
                    == staged.n_rows
                ):
                    return staged.rows.drop(*values).toDF("id", *values)
                statement.getConnection().rollback()
        raise RuntimeError(f"Others kept changing {self._target} during an update")

    def _ledger(self) -> DatabaseTable:
        receipts_table = DatabaseTable(self._spark, self._database, "output_receipts")
        # The table may already exist. Any other failure surfaces when the table is first used.
        with suppress(Py4JJavaError):
            self._execute(
                f"""CREATE TABLE {receipts_table._target} (
                    iteration_id BIGINT NOT NULL, file_name {TEXT_TYPE},
                    source_hash BIGINT NOT NULL, PRIMARY KEY (iteration_id, source_hash))"""
            )
        return receipts_table

    @contextmanager
    def _insertion(self, rows: DataFrame) -> Iterator[tuple[str, DataFrame]]:
        """Stage ``rows`` and yield the INSERT SQL (valid only in this context) and staged rows."""
        names = self._schema.names
        columns = ", ".join(self._columns[name] for name in names)
        staging_cols = ", ".join(f"c{i}" for i in range(len(names)))
        with self._stage(rows.to(self._schema), names) as staged:
            source = staged.table
            # Deduplication is expensive, so only do it when the row count indicates duplicates.
            if self._count(source) != staged.n_rows:
                source = f"(SELECT DISTINCT * FROM {source}) once"
            insert_sql = f"INSERT INTO {self._target} ({columns}) SELECT {staging_cols} FROM {source}"
            yield insert_sql, staged.rows

    @contextmanager
    def _deletion(self, keys: DataFrame) -> Iterator[str]:
        with self._stage(keys, keys.columns) as staged_keys:
            yield f"DELETE FROM {self._target} WHERE {self._matches(staged_keys, keys.columns)}"

    def _update_sql(self, staged: _StagedRows, update_cols: Sequence[str]) -> str:
        from_clause = (
            f"FROM {staged.table} s WHERE s.c0 = {self._target}.{self._columns['id']}"
        )
        assignments = ", ".join(
            f"{self._columns[name]} = (SELECT DISTINCT s.c{i} {from_clause})"
            for i, name in enumerate(update_cols, 1 + len(update_cols))
        )
        is_unchanged = self._matches(staged, ["id"], nullable=update_cols)
        return f"UPDATE {self._target} SET {assignments} WHERE {is_unchanged}"

    def _matches(
        self, staged: _StagedRows, key_cols: Sequence[str], nullable: Sequence[str] = ()
    ) -> str:
        """Build an EXISTS predicate matching target rows to a staged row's leading columns."""
        predicates = []
        for i, name in enumerate([*key_cols, *nullable]):
            target_col = f"{self._target}.{self._columns[name]}"
            both_null = (
                f" OR s.c{i} IS NULL AND {target_col} IS NULL"
                if name in nullable
                else ""
            )
            predicates.append(f"(s.c{i} = {target_col}{both_null})")
        return (
            f"EXISTS (SELECT 1 FROM {staged.table} s WHERE {' AND '.join(predicates)})"
        )

    @contextmanager
    def _stage(
        self, rows: DataFrame, target_cols: Sequence[str]
    ) -> Iterator[_StagedRows]:
        """Write ``rows`` to a staging table with columns c0, c1, ... typed like ``target_cols``."""
        numbered = materialize_with_size(
            rows.withColumn("row_no", F.monotonically_increasing_id())
        )
        table = f"{self._target}_staged_{uuid.uuid4().hex[:12]}"
        staging_cols = {
            f"c{i}": self._columns[name] for i, name in enumerate(target_cols)
        }
        select_list = ", ".join(
            f"{column} AS {alias}" for alias, column in staging_cols.items()
        )
        self._execute(
            f"CREATE TABLE {table} AS SELECT {select_list}, CAST(0 AS BIGINT) AS row_no "
            f"FROM {self._target} WITH NO DATA"
        )
        try:
            self._write_staged(numbered.rows.toDF(*staging_cols, "row_no"), table)
            yield _StagedRows(table, numbered.rows.drop("row_no"), numbered.n_rows)
        finally:
            self._execute(f"DROP TABLE {table}")

    def _write_staged(self, rows: DataFrame, table: str) -> None:
        """Write rows to a staging table.

        Derby rejects null strings as Spark binds them, so on Derby they are written with the table
        name as a sentinel value and then reset to NULL.
        """
        is_derby = self._database.options["url"].startswith("jdbc:derby:")
        text_cols = [
            name for name, dtype in rows.dtypes if dtype == "string" and is_derby
        ]
        self._write(rows.fillna(table, text_cols), table)
        self._execute(
            *(f"UPDATE {table} SET {c} = NULL WHERE {c} = '{table}'" for c in text_cols)
        )

    def _write(self, rows: DataFrame, table: str, **options: str) -> None:
        options = {
            "batchsize": ROWS_PER_STATEMENT,
            **options,
            **self._database.jdbc_options,
        }
        writer = rows.write.format("jdbc").mode("append").options(**options)
        writer.save(dbtable=table, numPartitions=self._database.connections)

    def _count(self, table: str) -> int:
        with self._database.transaction(self._spark) as statement:
            return fetch_first_row(statement, f"SELECT COUNT(*) FROM {table}")[0]

    def _execute(self, *statements: str) -> None:
        """Execute the statements in a single transaction."""
        with self._database.transaction(self._spark) as statement:
            for sql in statements:
                statement.execute(sql)

    @cached_property
    def _columns(self) -> dict[str, str]:
        return self._database.columns(self._spark, self._name)
