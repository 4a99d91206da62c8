"""Small-file I/O and directory listings on any Hadoop-compatible file system (HDFS, object stores, local)."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from quayside.functions.sizing import read_parquet
from quayside.session import new_scratch_path

COMPRESSION = "zstd"


class Folder:
    """A Hadoop FileSystem wrapper for paths relative to ``root``. Intended for metadata, not table data."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = str(root).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._hadoop_path(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path(self, rel_path: str) -> str:
        return f"{self.root}/{rel_path}"

    def _at(self, rel_path: str):
        return self._hadoop_path(self.path(rel_path))

    def exists(self, rel_path: str) -> bool:
        return self._system.exists(self._at(rel_path))

    def size(self, rel_path: str) -> int:
        """Return the size in bytes of a file or an entire directory tree."""
        return self._system.getContentSummary(self._at(rel_path)).getLength()

    def subfolders(self, rel_path: str) -> list[str]:
        """List the names of a directory's immediate subdirectories."""
        statuses = (
            self._system.listStatus(self._at(rel_path)) if self.exists(rel_path) else []
        )
        return [
            status.getPath().getName() for status in statuses if status.isDirectory()
        ]

    def files(self, rel_path: str) -> list[str]:
        """List the file names in a directory, non-recursively."""
        return [
            status.getPath().getName()
            for status in self._system.listStatus(self._at(rel_path))
            if status.isFile()
        ]

    def read_text(self, rel_path: str) -> str:
        stream = self._system.open(self._at(rel_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, rel_path: str, text: str) -> None:
        """Create a text file atomically. Never overwrites an existing file."""
        target = self._at(rel_path)
        temp_path = self._at(f"{rel_path}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._system.exists(target) or not self._system.rename(temp_path, target):
            self._system.delete(temp_path, False)
            raise FileExistsError(self.path(rel_path))

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. The target must not already exist."""
        self._system.mkdirs(self._at(target).getParent())
        if self.exists(target) or not self._system.rename(
            self._at(source), self._at(target)
        ):
            raise FileExistsError(self.path(target))

    def remove(self, rel_path: str) -> None:
        self._system.delete(self._at(rel_path), True)


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a unique scratch path on shared storage and delete it recursively on exit."""
    path = new_scratch_path(spark, purpose)
    try:
        yield path
    finally:
        parent, name = path.rsplit("/", 1)
        Folder(spark, parent).remove(name)


@contextmanager
def temporary_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` as a temporary Parquet table. Unlike a checkpoint, this supports column pruning."""
    with temporary_folder(rows.sparkSession, "table") as path:
        rows.write.parquet(path, compression=COMPRESSION)
        yield read_parquet(rows.sparkSession, rows.schema, path)
