"""File I/O for local, HDFS and cloud file systems, usable on both the driver and executors."""

from __future__ import annotations

import errno
import posixpath
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyarrow import fs
from pyspark.sql import SparkSession

_LOCATION_PATTERN = re.compile(r"(?:([a-z][a-z0-9]*):(?://([^/]*))?)?(.*)", re.DOTALL)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
# Object stores have no directories, and their writes are atomic.
_OBJECT_STORES = ("s3", "gcs")


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` that Spark uses for ``location``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_location(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified URI, so tasks resolve it the same way as Spark."""
    filesystem, path = resolve_hadoop_path(spark, location)
    return filesystem.makeQualified(path).toString()


class Storage:
    """Reads and writes files by path or URI, caching one connection per file system."""

    def __init__(self) -> None:
        self._local = fs.LocalFileSystem()
        self._remote: dict[str, tuple[fs.FileSystem, str]] = {}
        self._folders: set[str] = set()

    def reaches(self, location: str) -> bool:
        """Return whether the file system of ``location`` is supported in this environment."""
        try:
            self._resolve(location)
        except (pa.ArrowException, OSError):
            return False
        return True

    def size(self, location: str) -> int | None:
        """Return the file size in bytes, or None if the file does not exist."""
        filesystem, path = self._resolve(location)
        try:
            info = filesystem.get_file_info(path)
        except OSError as error:
            if error.errno == errno.ENAMETOOLONG:
                return None
            raise
        return info.size if info.is_file else None

    def entries(
        self, location: str, *, recursive: bool
    ) -> Iterator[tuple[str, fs.FileInfo]]:
        """Yield the relative path and info of each entry in a directory, if it exists."""
        filesystem, path = self._resolve(location)
        selector = fs.FileSelector(path, allow_not_found=True, recursive=recursive)
        for info in filesystem.get_file_info(selector):
            yield info.path.removeprefix(path.rstrip("/")), info

    def open(self, location: str) -> pa.NativeFile:
        """Open a file for random-access reads."""
        filesystem, path = self._resolve(location)
        return filesystem.open_input_file(path)

    def read(self, location: str) -> bytes | None:
        """Return the file contents, or None if the file does not exist."""
        try:
            with self.open(location) as file:
                return file.read()
        except FileNotFoundError:
            return None

    def write(self, root: str, path: str, content: bytes) -> None:
        """Write ``path`` under ``root`` atomically, even if two attempts run concurrently."""
        filesystem, root_dir = self._resolve(root)
        target_path = staging_path = f"{root_dir}/{path}"
        if filesystem.type_name not in _OBJECT_STORES:
            staging_path = f"{root_dir}/_staging/{uuid.uuid4().hex}"
            for parent in {
                posixpath.dirname(staging_path),
                posixpath.dirname(target_path),
            } - self._folders:
                filesystem.create_dir(parent)
                self._folders.add(parent)
        with filesystem.open_output_stream(staging_path, compression=None) as file:
            file.write(content)
        if staging_path != target_path:
            filesystem.move(staging_path, target_path)

    def _resolve(self, location: str) -> tuple[fs.FileSystem, str]:
        scheme, authority, path = _LOCATION_PATTERN.fullmatch(location).groups()
        if scheme in (None, "file"):
            return self._local, path
        uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority or ''}"
        if uri not in self._remote:
            self._remote[uri] = fs.FileSystem.from_uri(uri)
        filesystem, bucket = self._remote[uri]
        return filesystem, bucket.rstrip("/") + path
