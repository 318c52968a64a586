"""Read raw files with Spark's binaryFile source, in batch or streaming, on any Hadoop filesystem."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from sonolake.runtime import create_empty_df
from sonolake.schemas import schema_of
from sonolake.storage import resolve_hadoop_path

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_folder(
    reader: DataFrameReader | DataStreamReader, root: str, pattern: str = ""
) -> DataFrame:
    """Read the files under ``root`` with the ``stored_files`` schema plus a ``location`` column.

    ``root`` must be fully qualified, and ``path`` is relative to it. Audio operators skip
    ``content`` and fetch byte ranges from ``location``, so recordings can be any size. Spark
    ignores empty files and files whose names start with a dot or an underscore.
    """
    files = (
        reader.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", "true")
        .load(f"{root}/{pattern}")
    )
    # Derive the location from _metadata so that filters can prune files without opening them.
    location = F.expr("url_decode(replace(_metadata.file_path, '+', '%2B'))")
    modified_utc = "timestampadd(MICROSECOND, unix_micros(modificationTime), TIMESTAMP_NTZ '1970-01-01')"
    return files.select(
        F.substr(location, F.lit(len(root.rstrip("/")) + 1)).alias("path"),
        F.expr(modified_utc).alias("modified"),
        F.col("length").alias("size_bytes"),
        "content",
        location.alias("location"),
    )


def read_glob(spark: SparkSession, root: str, pattern: str) -> DataFrame:
    """Call ``read_folder`` on a glob pattern, or return an empty DataFrame if nothing matches."""
    filesystem, path = resolve_hadoop_path(spark, f"{root}/{pattern}")
    if not filesystem.globStatus(path):
        return create_empty_df(spark, schema_of("stored_files"))
    return read_folder(spark.read, root, pattern)
