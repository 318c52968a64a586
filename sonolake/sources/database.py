"""JDBC access to the labelling application's relational database."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from itertools import pairwise

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from sonolake.runtime import is_local_mode
from sonolake.settings import CONF_PREFIX

_READ_OPTIONS = {"fetchsize": "10000", "preferTimestampNTZ": "true"}
# Without this, strings are bound as varchar, which PostgreSQL rejects for enum columns.
_POSTGRESQL_OPTIONS = {"stringtype": "unspecified"}

# Range-partitioning keys for the tables that grow. They let a single recording, run or label span
# multiple tasks. An index on these columns makes both the boundary queries and the reads cheap.
SPLIT_KEYS = {
    "audio_files": ("name",),
    "labeled_clips": ("file_name", "offset_secs"),
    "model_iterations": ("id",),
    "model_labels": ("iteration_id",),
    "model_outputs": ("iteration_id", "file_name", "offset_secs"),
    "output_receipts": ("iteration_id", "source_hash"),
    "training_errors": ("iteration_id", "file_name", "offset_secs"),
}
MIN_ROWS_PER_READER = 10_000


@dataclass(frozen=True)
class Database:
    """Connection settings and JDBC helpers for the database.

    Attributes:
        options: Spark JDBC options, such as ``url``, ``user`` and ``password``.
        names: Name overrides for tables and columns that are named differently in the database.
        connections: Maximum number of tasks that read or write a table concurrently.
    """

    options: Mapping[str, str] = field(repr=False)
    names: Mapping[str, str] = field(default_factory=dict)
    connections: int = 8
    # Partition predicates are safe to cache: stale ones still cover every row exactly once.
    _splits: dict[str, list[str]] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    @classmethod
    def from_conf(cls, spark: SparkSession) -> Database | None:
        """Build a ``Database`` from the Spark configuration, or return None if no URL is set.

        Reads ``spark.sonolake.database.<option>``, ``.database_name.<table or column>``
        and ``.database_connections``.
        """
        conf = spark.conf.getAll

        def get_conf_group(group: str) -> dict[str, str]:
            prefix = f"{CONF_PREFIX}{group}."
            return {
                key.removeprefix(prefix): conf[key]
                for key in conf
                if key.startswith(prefix)
            }

        connections = int(
            conf.get(f"{CONF_PREFIX}database_connections") or cls.connections
        )
        options = get_conf_group("database")
        return (
            cls(options, get_conf_group("database_name"), connections)
            if "url" in options
            else None
        )

    @classmethod
    def embedded(cls, spark: SparkSession, folder: str) -> Database:
        """Return a Derby database embedded in Spark's JVM, for running jobs without a server."""
        if not is_local_mode(spark):
            raise ValueError(
                f"Executors cannot reach an embedded database; set {CONF_PREFIX}database.url"
            )
        null_stream_method = "java.io.OutputStream.nullOutputStream"
        spark._jvm.System.setProperty("derby.stream.error.method", null_stream_method)
        # Use one connection, since parallel writes to a Derby table only cause contention.
        return cls(
            {"url": f"jdbc:derby:{folder.removeprefix('file:')};create=true"},
            connections=1,
        )

    @property
    def jdbc_options(self) -> dict[str, str]:
        """``options`` merged over the dialect defaults needed to write enum status columns."""
        is_postgresql = self.options["url"].startswith("jdbc:postgresql:")
        return {**(_POSTGRESQL_OPTIONS if is_postgresql else {}), **self.options}

    def name_of(self, name: str) -> str:
        """Return the database-side name of a table or column."""
        return self.names.get(name, name)

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read a table, partitioning large ones evenly across the available connections."""
        if not self._splits.get(table):
            self._splits[table] = self._even_splits(spark, table)
        properties = {**_READ_OPTIONS, **self.jdbc_options}
        url = properties.pop("url")
        splits = self._splits[table] or None
        df = spark.read.jdbc(
            url, self.name_of(table), predicates=splits, properties=properties
        )
        return df.toDF(*map(self._our_name, df.columns))

    def columns(self, spark: SparkSession, table: str) -> dict[str, str]:
        """Map each of a table's logical column names to its quoted SQL identifier."""
        db_columns = self._reader(spark).load(dbtable=self.name_of(table)).columns
        return {
            self._our_name(column): self.quote(spark, column) for column in db_columns
        }

    def quote(self, spark: SparkSession, column: str) -> str:
        """Quote a column name for the database's SQL dialect."""
        return self._dialect(spark).quoteIdentifier(column)

    @contextmanager
    def transaction(self, spark: SparkSession) -> Iterator[JavaObject]:
        """Yield a JDBC statement, committing on success and rolling back on error.

        Uses the same connection factory as Spark's JDBC tasks.
        """
        jvm = spark._jvm
        options = jvm.PythonUtils.toScalaMap({**self.jdbc_options, "dbtable": "unused"})
        jdbc_options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            options
        )
        connection_factory = self._dialect(spark).createConnectionFactory(jdbc_options)
        with closing(connection_factory.apply(-1)) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection.createStatement()
                connection.commit()
            finally:
                connection.rollback()

    def _even_splits(self, spark: SparkSession, table: str) -> list[str]:
        """Build partition predicates from split key quantiles, using the database's sort order."""
        if table not in SPLIT_KEYS or self.connections < 2:
            return []
        db_table = self.name_of(table)
        columns = self.columns(spark, table)
        key_cols = [
            columns[column] for column in SPLIT_KEYS[table] if column in columns
        ]
        key_sql = ", ".join(key_cols)
        has_key = " AND ".join(f"{c} IS NOT NULL" for c in key_cols)
        if not key_cols:
            return []
        with self.transaction(spark) as statement:
            (n_rows,) = fetch_first_row(
                statement, f"SELECT COUNT(*) FROM {db_table} WHERE {has_key}"
            )
            n_partitions = min(self.connections, n_rows // MIN_ROWS_PER_READER)
            query = f"SELECT {key_sql} FROM {db_table} WHERE {has_key} ORDER BY {key_sql} OFFSET"
            bounds = [
                fetch_first_row(
                    statement,
                    f"{query} {n_rows * i // n_partitions} ROWS FETCH NEXT ROW ONLY",
                )
                for i in range(1, n_partitions)
            ]
        predicates = [
            sql
            for bound in bounds
            if (sql := self._sorts_before(spark, key_cols, bound))
        ]
        if not predicates:
            return []
        ranges = pairwise(["1 = 0", *predicates, "1 = 1"])
        first, *rest = (
            f"({has_key} AND NOT ({low}) AND ({high}))" for low, high in ranges
        )
        return [f"({first} OR NOT ({has_key}))", *rest]

    def _sorts_before(
        self, spark: SparkSession, key_cols: Sequence[str], bound: Sequence
    ) -> str:
        """Build a SQL predicate for rows whose key sorts before ``bound``.

        The comparison stops at the first value with no SQL literal (NaN or infinity).
        """
        if not bound or (isinstance(bound[0], float) and not math.isfinite(bound[0])):
            return ""
        value = self._dialect(spark).compileValue(bound[0])
        tiebreak = self._sorts_before(spark, key_cols[1:], bound[1:])
        return f"{key_cols[0]} < {value}" + (
            f" OR {key_cols[0]} = {value} AND ({tiebreak})" * bool(tiebreak)
        )

    def _our_name(self, column: str) -> str:
        logical_names = {db_name.lower(): name for name, db_name in self.names.items()}
        return logical_names.get(column.lower(), column.lower())

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        return spark.read.format("jdbc").options(
            **{**_READ_OPTIONS, **self.jdbc_options}
        )

    def _dialect(self, spark: SparkSession) -> JavaObject:
        return spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.options["url"]
        )


def fetch_first_row(statement: JavaObject, query: str) -> list:
    """Run a query and return the values of its first row, or an empty list if there are no rows."""
    with closing(statement.executeQuery(query)) as result:
        n_columns = result.getMetaData().getColumnCount() if result.next() else 0
        return [result.getObject(i + 1) for i in range(n_columns)]
