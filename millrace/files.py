"""Utilities for small files on any file system the session can access (local, HDFS or object storage)."""

import json
import uuid

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``path``, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._parquet_reader = getattr(
            spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader"
        )
        self._hadoop = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._hadoop.isFile(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._hadoop.getContentSummary(self._path(path)).getLength()

    def row_groups(self, path: str) -> int:
        """Return the number of row groups in a Parquet file, which caps its scan parallelism."""
        reader = self._parquet_reader.open(self._hadoop.getConf(), self._path(path))
        try:
            return reader.getRowGroups().size()
        finally:
            reader.close()

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._hadoop.listStatus(self._path(folder))
        )

    def make_folder_until_exit(self, folder: str) -> None:
        """Create a folder that is deleted on application exit. Raise ``FileExistsError`` if it already exists."""
        if self.exists(folder):
            raise FileExistsError(folder)
        self._hadoop.mkdirs(self._path(folder))
        self._hadoop.deleteOnExit(self._path(folder))

    def uri(self, path: str) -> str:
        """Return ``path`` as a fully qualified URI, so every machine and library resolves it the same way."""
        return self._hadoop.makeQualified(self._path(path)).toUri().toASCIIString()

    def remove_folder(self, folder: str) -> None:
        self._hadoop.delete(self._path(folder), True)

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder. ``target`` must not already exist."""
        self._hadoop.mkdirs(self._path(target).getParent())
        if self.exists(target) or not self._hadoop.rename(
            self._path(source), self._path(target)
        ):
            raise FileExistsError(target)

    def swap_in(self, staging_dir: str, target: str, archive_dir: str) -> None:
        """Move ``staging_dir`` to ``target``, first archiving any existing version under ``archive_dir``."""
        if self.exists(target):
            self.move(
                target, f"{archive_dir}/{target.rpartition('/')[2]}-{uuid.uuid4().hex}"
            )
        self.move(staging_dir, target)

    def claim(self, path: str, **settings: object) -> None:
        """Record a folder's settings in the file ``path`` on first use; raise ``ValueError`` if they later differ."""
        requested = json.dumps(settings, default=str, sort_keys=True)
        if not self.exists(path):
            self.create_text(path, requested)
        elif (stored := self.read_text(path)) != requested:
            raise ValueError(
                f"{path.rpartition('/')[0]} belongs to {stored}, not to {requested}"
            )

    def read_text(self, path: str) -> str:
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        stream = self._hadoop.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)
