"""Utilities for metadata files and scratch folders on any Hadoop-compatible file system."""

import json
import tempfile
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_current_scratch_folder: ContextVar[str | None] = ContextVar(
    "enclosing_scratch", default=None
)


class HadoopPath:
    """A file or folder accessed through the Hadoop FileSystem API, using the session's configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def stamp(self) -> str:
        """Return a fingerprint of the file's size and modification time, used to detect rewrites."""
        status = self._files.getFileStatus(self._path)
        return f"{status.getLen()}@{status.getModificationTime()}"

    def address(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._path).toString()

    def read_text(self) -> str:
        """Read the entire file as text."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, contents: bytes) -> None:
        """Create the file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(contents)
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(self._path.toString())

    def create_temporary_folder(self) -> None:
        """Create the folder and register it for deletion on application exit. It must not already exist."""
        if self.exists():
            raise FileExistsError(self._path.toString())
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def remove_temporary_folder(self) -> None:
        """Delete the folder immediately, but only if this application created it as a temporary folder."""
        if self._files.cancelDeleteOnExit(self._path):
            self.remove()

    def remove(self) -> None:
        """Delete the folder recursively. The caller must have created it during the current run."""
        self._files.delete(self._path, True)


class VersionLog:
    """A JSON commit log in a folder's ``_versions``, numbered from 1. The latest entry holds the current state."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder

    def count(self) -> int:
        """Count the log entries. Uses binary search instead of a listing, since streams write many entries."""
        low, high = 0, 1
        while self._note(high).exists():
            low, high = high, 2 * high
        return low + bisect_left(
            range(low + 1, high), True, key=lambda n: not self._note(n).exists()
        )

    def latest(self) -> dict[str, Any] | None:
        """Return the latest entry, or ``None`` if the log is empty."""
        count = self.count()
        return json.loads(self._note(count).read_text()) if count else None

    def add(self, number: int, note: dict[str, Any]) -> None:
        """Write the next entry. Raise ``FileExistsError`` if another writer already committed ``number``."""
        self._note(number).create(json.dumps(note).encode())

    def _note(self, number: int) -> HadoopPath:
        return HadoopPath(self._spark, f"{self._folder}/_versions/{number:012d}.json")


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder for intermediate results that all executors can access."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if is_local_mode(spark):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
    )


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a scratch folder in the shared folder, deleted when the application or ``scratch_scope`` exits."""
    if parent_folder := _current_scratch_folder.get():
        return f"{parent_folder}/{label}-{uuid.uuid4().hex}"
    path = f"{get_shared_folder(spark).rstrip('/')}/unspent-{label}-{uuid.uuid4().hex}"
    HadoopPath(spark, path).create_temporary_folder()
    return path


@contextmanager
def scratch_space(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a new scratch folder and clean it up when the ``with`` block exits."""
    folder = create_scratch_folder(spark, label)
    try:
        yield folder
    finally:
        HadoopPath(spark, folder).remove_temporary_folder()


@contextmanager
def scratch_scope(spark: SparkSession, label: str) -> Iterator[None]:
    """On exit, clean up all scratch folders that this thread created inside the ``with`` block."""
    with scratch_space(spark, label) as folder:
        token = _current_scratch_folder.set(folder)
        try:
            yield
        finally:
            _current_scratch_folder.reset(token)
