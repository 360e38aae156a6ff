"""Parquet tables with atomic, idempotent writes.

Spark may deliver a micro-batch to a sink twice, and plain Parquet supports neither transactions nor updates. Each
write therefore goes to a new directory under ``data/`` and is published by a commit file under ``commits/`` that lists
the live directories and each writer's last batch. A failed write leaves the table unchanged, an already committed
batch is skipped, and no file is ever overwritten. Concurrent writers are not supported.

A writer deletes its own directories once no retained version references them, so a running job's storage stays within
a constant factor of its live data. It never deletes data from earlier runs; ``unused_folders`` lists those directories.
"""

import json
import uuid
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from millrace.arguments import require_at_least
from millrace.files import FileSystem
from millrace.operators.dedup import latest_per_key
from millrace.operators.joins import lookup
from millrace.session import default_settings

# Tiered compaction merges this many same-level parts into one at the next level: O(log(writes)) rewrites per row.
PARTS_PER_LEVEL = 8

# Number of recent table versions to retain. Increase it if readers run for longer than this many batches.
KEPT_VERSIONS_SETTING = "spark.millrace.keptVersions"
_KEPT_VERSIONS = 8

# Spark's default timestamp encoding has no column statistics, which prevents file skipping on time filters.
_PRUNABLE_TIMESTAMPS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}


class Batch(NamedTuple):
    """Identifies a write. Batch numbers increase monotonically per writer, and a retry reuses the same number."""

    writer: str
    number: int


class _Part(NamedTuple):
    rows: str
    removed: str | None
    level: int


class _Commit(NamedTuple):
    schema: dict
    parts: list[_Part]
    writers: dict[str, int]
    written: str

    def holds(self, batch: Batch | None) -> bool:
        return (
            batch is not None
            and batch.writer in self.writers
            and self.writers[batch.writer] >= batch.number
        )

    def folders(self) -> set[str | None]:
        return {
            self.written,
            *(name for part in self.parts for name in (part.rows, part.removed)),
        }


class _StoredTable:
    """Base class that provides reads, overwrites and the commit log."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._files = FileSystem(spark, path)
        self._known_version = 0
        self._kept_versions = int(
            spark.conf.get(KEPT_VERSIONS_SETTING, str(_KEPT_VERSIONS))
        )
        require_at_least(2, kept_versions=self._kept_versions)
        # Maps each directory written by this instance to the last version known to reference it.
        self._own_folders: dict[str, int] = {}

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._version() > 0

    def holds(self, batch: Batch) -> bool:
        """Return whether ``batch`` has been committed."""
        return self.exists() and self._current().holds(batch)

    def next_batch(self, writer: str) -> Batch:
        """Return the batch after the last one committed by ``writer``."""
        return Batch(
            writer, self._current().writers.get(writer, -1) + 1 if self.exists() else 0
        )

    def read(self) -> DataFrame:
        """Return a snapshot of the current version, valid for as long as that version is retained."""
        commit = self._current()
        return self._rows(commit.parts, commit.schema)

    def before(self, batch: Batch) -> DataFrame | None:
        """Return the snapshot preceding ``batch``, so that a retry reads the same state as the first attempt.

        Return ``None`` if the table did not exist at that point.
        """
        commit = self._commit(self._version_before(batch))
        return commit and self._rows(commit.parts, commit.schema)

    def replace(self, rows: DataFrame, batch: Batch | None = None) -> DataFrame:
        """Overwrite the table with ``rows`` and return the written rows."""
        return self._write(rows, batch, keep_old=False)

    def compact(self) -> None:
        """Rewrite the table as a single part to avoid merge-on-read. The table's job must not be running."""
        self.replace(self.read())

    def folders(self) -> list[str]:
        """Return the data directories of the current version."""
        parts = self._current().parts
        return [
            self._folder(name)
            for part in parts
            for name in (part.rows, part.removed)
            if name
        ]

    def unused_folders(self) -> list[str]:
        """Return directories left by failed, overwritten or compacted writes. Delete them only while no job runs."""
        live = set(self.folders())
        return [
            folder
            for folder in map(self._folder, self._files.names(f"{self.path}/data"))
            if folder not in live
        ]

    def _write(
        self,
        rows: DataFrame,
        batch: Batch | None,
        keep_old: bool,
        removed: DataFrame | None = None,
    ) -> DataFrame:
        version = self._version()
        previous = self._commit(version)
        if previous and previous.holds(batch):
            original_commit = self._commit(self._version_before(batch) + 1)
            written_df = self._load([original_commit.written], original_commit.schema)
            return (
                written_df
                if original_commit.writers[batch.writer] == batch.number
                else written_df.limit(0)
            )
        parts = previous.parts if previous and keep_old else []
        if parts:
            rows = _align_to_schema(rows, StructType.fromJson(previous.schema))
        part = _Part(
            self._save(rows), None if removed is None else self._save(removed), level=0
        )
        schema = rows.schema.toNullable().jsonValue()
        writers = (previous.writers if previous else {}) | (
            {batch.writer: batch.number} if batch else {}
        )
        commit = _Commit(
            schema, self._compacted([*parts, part], schema), writers, part.rows
        )
        self._files.create_text(
            self._commit_file(version + 1), json.dumps(commit._asdict())
        )
        self._reclaim({version: previous, version + 1: commit})
        return self._load([part.rows], schema)

    def _reclaim(self, recent_commits: dict[int, _Commit | None]) -> None:
        for version, commit in recent_commits.items():
            referenced = self._own_folders.keys() & (commit.folders() if commit else ())
            self._own_folders.update(dict.fromkeys(referenced, version))
        for name, last_used_version in list(self._own_folders.items()):
            if last_used_version <= max(recent_commits) - self._kept_versions:
                self._files.remove_folder(self._folder(name))
                del self._own_folders[name]

    def _compacted(self, parts: list[_Part], schema: dict) -> list[_Part]:
        while (
            len(parts) >= PARTS_PER_LEVEL
            and parts[-PARTS_PER_LEVEL].level == parts[-1].level
        ):
            older, to_compact = parts[:-PARTS_PER_LEVEL], parts[-PARTS_PER_LEVEL:]
            tombstones = [part.removed for part in to_compact if part.removed]
            removed = (
                self._save(self._load(tombstones, schema))
                if older and tombstones
                else None
            )
            parts = [
                *older,
                _Part(
                    self._save(self._rows(to_compact, schema)),
                    removed,
                    parts[-1].level + 1,
                ),
            ]
        return parts

    def _rows(self, parts: Sequence[_Part], schema: dict) -> DataFrame:
        return self._load([part.rows for part in parts], schema)

    def _save(self, rows: DataFrame) -> str:
        name = uuid.uuid4().hex
        self._own_folders[name] = self._known_version + 1
        with default_settings(rows.sparkSession, _PRUNABLE_TIMESTAMPS):
            self._write_files(rows, self._folder(name))
        return name

    def _load(self, names: Sequence[str], schema: dict) -> DataFrame:
        return self._read_files(
            [self._folder(name) for name in names], StructType.fromJson(schema)
        )

    def _write_files(self, rows: DataFrame, folder: str) -> None:
        rows.write.parquet(folder)

    def _read_files(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*folders)

    def _folder(self, name: str) -> str:
        return f"{self.path}/data/{name}"

    def _commit_file(self, version: int) -> str:
        return f"{self.path}/commits/{version:012d}.json"

    def _version(self) -> int:
        """Find the latest version by exponential search, to avoid listing the ever-growing commit directory."""
        step = 1
        while step:
            if self._files.exists(self._commit_file(self._known_version + step)):
                self._known_version += step
                step *= 2
            else:
                step //= 2
        return self._known_version

    def _version_before(self, batch: Batch) -> int:
        version = self._version()
        while version and self._commit(version).holds(batch):
            version -= 1
        return version

    def _commit(self, version: int) -> _Commit | None:
        if not version:
            return None
        commit = _Commit(
            **json.loads(self._files.read_text(self._commit_file(version)))
        )
        return commit._replace(parts=[_Part(*part) for part in commit.parts])

    def _current(self) -> _Commit:
        commit = self._commit(self._version())
        if commit is None:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        return commit


class Table(_StoredTable):
    """A table that supports idempotent appends."""

    def append(self, rows: DataFrame, batch: Batch | None = None) -> DataFrame:
        """Append ``rows`` unless ``batch`` is already committed, and return the rows written for that batch."""
        return self._write(rows, batch, keep_old=True)


class KeyedTable(_StoredTable):
    """A merge-on-read table with one row per key. Key comparison is null-safe.

    An upsert writes only the changed keys, and row versions are merged on read or during compaction. The default is
    last-write-wins. Pass ``merge(rows, keys)`` to override this, for example to sum counts. The function must return
    one row per key and accept its own output as input.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        merge: Callable[[DataFrame, Sequence[str]], DataFrame] | None = None,
    ):
        super().__init__(spark, path)
        self.keys = list(keys)
        self.merge = merge

    def upsert(
        self,
        rows: DataFrame,
        batch: Batch | None = None,
        remove: DataFrame | None = None,
    ) -> DataFrame:
        """Delete the keys in ``remove``, then upsert ``rows`` (one per key), in a single atomic commit.

        This is a no-op if ``batch`` is already committed. Return the rows written for that batch.
        """
        return self._write(
            rows,
            batch,
            keep_old=True,
            removed=None if remove is None else remove.select(self.keys),
        )

    def _rows(self, parts: Sequence[_Part], schema: dict) -> DataFrame:
        if len(parts) == 1:
            return super()._rows(parts, schema)
        columns = StructType.fromJson(schema).names
        has_tombstones = any(part.removed for part in parts)
        if self.merge and not has_tombstones:
            # Write order does not matter here, so read all parts in a single scan.
            return self.merge(super()._rows(parts, schema), self.keys).select(columns)
        df = self._by_part([part.rows for part in parts], schema)
        if has_tombstones:
            tombstones = self._by_part([part.removed for part in parts], schema)
            latest_tombstones = tombstones.groupBy(self.keys).agg(
                F.max("_part").alias("_removed_in")
            )
            df = lookup(df, latest_tombstones, self.keys).filter(
                col("_part") >= coalesce("_removed_in", lit(0))
            )
        if self.merge:
            return self.merge(df.select(columns), self.keys).select(columns)
        return latest_per_key(
            df.select(*columns, "_part"), self.keys, ["_part"]
        ).select(columns)

    def _by_part(self, names: Sequence[str | None], schema: dict) -> DataFrame:
        part_dfs = [
            self._load([name], schema).withColumn("_part", lit(i))
            for i, name in enumerate(names)
            if name
        ]
        return reduce(DataFrame.unionByName, part_dfs)


def _align_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    if sorted(rows.columns) != sorted(schema.names):
        raise ValueError(
            f"the table has the columns {schema.names}, but the rows have {rows.columns}"
        )
    return rows.to(schema)
