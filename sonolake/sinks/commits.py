"""A commit log of small, versioned JSON files that tracks which data folders are committed."""

from __future__ import annotations

import json
import os
import tempfile
import uuid
from bisect import bisect_left
from collections.abc import Callable
from contextlib import closing, suppress

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from sonolake.storage import resolve_hadoop_path


class CommitLog:
    """A transaction log that makes multi-file writes atomic.

    Spark writes to a uniquely named folder, which becomes visible to readers only when the next
    commit file references it. A job that stops before committing has no visible effect.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._filesystem, self._folder = resolve_hadoop_path(
            spark, f"{folder}/_commits"
        )

    def latest(self) -> dict:
        """Return the latest commit, or an empty dict if there are no commits."""
        return self._read(self._latest_version())

    def commit(self, update_func: Callable[[dict], dict]) -> dict:
        """Apply ``update_func`` to the latest commit and commit the result if it differs.

        Uses optimistic concurrency: if another writer commits first, ``update_func`` is retried on
        that writer's commit, so no update is lost.
        """
        while True:
            version = self._latest_version()
            current_state = self._read(version)
            new_state = update_func(current_state)
            if new_state == current_state or self._create(
                version + 1, json.dumps(new_state).encode()
            ):
                return new_state

    def _file(self, name: int | str) -> JavaObject:
        return self._folder.suffix(f"/{name}.json")

    def _latest_version(self) -> int:
        """Find the latest version by exponential search.

        Versions are contiguous, so no directory listing is needed.
        """

        def is_missing(version: int) -> bool:
            return not self._filesystem.exists(self._file(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )

    def _read(self, version: int) -> dict:
        if version == 0:
            return {}
        with closing(self._filesystem.open(self._file(version))) as file:
            return json.loads(file.readAllBytes())

    def _create(self, version: int, content: bytes) -> bool:
        """Create a commit file atomically. Return False if it already exists."""
        target = self._file(version)
        if self._filesystem.getScheme() == "file":
            # Fall back to the rename below if the mount does not support hard links.
            with suppress(OSError):
                return _link_new_file(target.toUri().getPath(), content)
        staging_path = self._file(f"staged-{uuid.uuid4().hex}")
        with closing(self._filesystem.create(staging_path)) as file:
            file.write(content)
        try:
            if not self._filesystem.exists(target) and self._filesystem.rename(
                staging_path, target
            ):
                return True
        except Py4JJavaError:
            if not self._filesystem.exists(target):
                raise
        if not self._filesystem.exists(target):
            raise OSError(f"Could not create {target.toString()}")
        return False


def _link_new_file(path: str, content: bytes) -> bool:
    """Create a file atomically with a hard link. Return False if it already exists.

    On a mounted filesystem, a rename would overwrite another writer's file, whereas a link fails.
    """
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with tempfile.NamedTemporaryFile(
        dir=os.path.dirname(path), buffering=0
    ) as staging_file:
        staging_file.write(content)
        os.chmod(staging_file.name, 0o644)
        try:
            os.link(staging_file.name, path)
        except FileExistsError:
            return False
    return True
