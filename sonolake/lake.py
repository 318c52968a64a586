"""Central definition of the input and output locations used by jobs."""

from __future__ import annotations

import os
import uuid
from copy import copy
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sonolake.operators.scale import materialize
from sonolake.runtime import ensure_checkpoint_dir
from sonolake.schemas import INPUT_TABLES, schema_of
from sonolake.settings import CONF_PREFIX, Settings
from sonolake.sinks.database import DatabaseTable
from sonolake.sinks.tables import Table
from sonolake.sources.database import Database
from sonolake.sources.folder import read_folder, read_glob
from sonolake.sources.store import FolderStore, RowStore, Store
from sonolake.sources.tables import conform_to_schema
from sonolake.storage import Storage, qualify_location

# Labelling application tables that jobs write to.
APPLICATION_TABLES = ("model_iterations", "model_outputs", "training_errors")


class Lake:
    """The input tables, file store and output folder of a deployment.

    If ``tables`` is a database, statuses, accuracies, training errors and detections are written
    back to it. A folder of tables is read-only: updates are stored in the output folder and are
    visible to all later jobs that use the same output folder.

    Args:
        tables: A folder containing ``<table>.parquet``, or the labelling application's database.
        output: Output folder. Defaults to a new folder under ``spark.checkpoint.dir``.
        files: A folder of raw files to use as the file store instead of ``stored_files``.
        settings: Job settings. Defaults to those in the Spark configuration.
    """

    def __init__(
        self,
        spark: SparkSession,
        tables: str | os.PathLike | Database,
        output: str | os.PathLike | None = None,
        files: str | os.PathLike | None = None,
        settings: Settings | None = None,
    ) -> None:
        output = output or f"{ensure_checkpoint_dir(spark)}/sonolake-{uuid.uuid4().hex}"
        self.spark = spark
        self.tables = tables
        self.output = qualify_location(spark, str(output))
        self.files = qualify_location(spark, str(files)) if files else None
        self.settings = settings or Settings.from_conf(spark)

    @classmethod
    def of(cls, spark: SparkSession, data: LakeSource, **settings: object) -> Lake:
        """Resolve ``data`` to a lake, applying any non-None ``settings`` as overrides.

        Locations not specified by ``data`` fall back to the Spark configuration:
        ``spark.sonolake.tables`` or ``.database.*``, ``.output`` and ``.files``.
        """
        lake = copy(data) if isinstance(data, Lake) else cls._configured(spark, data)
        overrides = {
            name: value for name, value in settings.items() if value is not None
        }
        lake.settings = replace(lake.settings, **overrides)
        return lake

    @classmethod
    def _configured(cls, spark: SparkSession, data: str | os.PathLike | None) -> Lake:
        tables, output, files = (
            spark.conf.get(CONF_PREFIX + key, None)
            for key in ("tables", "output", "files")
        )
        if data is None:
            data = tables or Database.from_conf(spark)
            if not data or not output:
                raise ValueError(
                    f"Set {CONF_PREFIX}output, and {CONF_PREFIX}tables or {CONF_PREFIX}database.url"
                )
        return cls(spark, data, output, files)

    def read(self, name: str) -> DataFrame:
        """Read the current contents of an input or output table."""
        if name in INPUT_TABLES and name not in APPLICATION_TABLES:
            return self.source(name)
        return self.table(name).read()

    def pinned(self, df: DataFrame) -> DataFrame:
        """Snapshot ``df`` if the source is a database, which each action would query again."""
        return materialize(df) if isinstance(self.tables, Database) else df

    def create_views(self, *names: str) -> None:
        """Register the tables' current rows as temp views for ``spark.sql`` and ``spark.table``."""
        for name in names:
            self.read(name).createOrReplaceTempView(name)

    def table(self, name: str) -> Table | DatabaseTable:
        """Return a writable handle to a table."""
        if isinstance(self.tables, Database) and name in APPLICATION_TABLES:
            return DatabaseTable(self.spark, self.tables, name)
        load_initial = partial(self.source, name) if name in INPUT_TABLES else None
        return Table(self.spark, f"{self.output}/tables", name, load_initial)

    def replace_iterations(
        self, name: str, iterations: DataFrame, df: DataFrame
    ) -> DataFrame:
        """Overwrite all of a table's rows for ``iterations`` with ``df``, which may be empty."""
        return self.table(name).replace(iterations.select("iteration_id"), df)

    def source(self, name: str, *, checked: bool = False) -> DataFrame:
        """Read an input table directly from its source, using its declared schema.

        If ``checked`` is set, a Parquet table's schema is first validated against the declared one,
        which requires reading file metadata. Database tables are always validated.
        """
        if name == "stored_files" and self.files:
            return self.store.below("/")
        if isinstance(self.tables, Database):
            return conform_to_schema(self.tables.read(self.spark, name), name)
        if checked:
            return conform_to_schema(self.spark.read.parquet(self._parquet(name)), name)
        return self.spark.read.schema(schema_of(name)).parquet(self._parquet(name))

    def stream(self, name: str) -> DataFrame:
        """Read an input table as a file stream, including files appended by jobs."""
        reader = self.spark.readStream.options(
            maxBytesPerTrigger=self.settings.stream_batch_bytes,
            # By default Spark ignores files more than a week older than the newest it has seen.
            maxFileAge="36500d",
        )
        if name == "stored_files" and self.files:
            files = read_folder(reader, self.files)
            return files if Storage().reaches(self.files) else files.drop("location")
        if isinstance(self.tables, Database):
            raise ValueError(
                f"{name} lies in a database and cannot be read as a stream"
            )
        # Braces make the path a glob, which lets the stream read either a folder or a single file.
        df = reader.schema(schema_of(name)).parquet(self._parquet(f"{{{name}}}"))
        if name in APPLICATION_TABLES:
            df = df.union(reader.parquet(self.table(name).added_files))
        return df

    @property
    def store(self) -> Store:
        """The file store. Folders accessible only through Hadoop use Spark's built-in source."""
        if not self.files:
            return RowStore(self.source("stored_files"))
        if Storage().reaches(self.files):
            return FolderStore(self.spark, self.files)
        return RowStore(read_folder(self.spark.read, self.files).drop("location"))

    def written_files(self, pattern: str) -> DataFrame:
        """Read plain files in the output folder that match a glob, as ``stored_files`` rows."""
        return read_glob(self.spark, self.output, pattern)

    def _parquet(self, name: str) -> str:
        return f"{self.tables}/{name}.parquet"


# Input accepted by every job: a lake, a folder of tables, or None to use the Spark configuration.
LakeSource = Lake | str | os.PathLike | None
