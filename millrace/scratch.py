"""Intermediate results, materialized to the cluster's shared storage so that they survive executor loss.

Each scratch folder is scoped to a ``temporary_results`` block or to the Spark application, and deleted when that ends.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from millrace.files import FileSystem
from millrace.session import default_settings, is_local_mode

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Shuffle files are not reused once a table is written, so delete them without waiting for garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Scratch folders for each active ``temporary_results`` block in this thread, innermost last.
_active_scopes: ContextVar[tuple[list[str], ...]] = ContextVar(
    "open_blocks", default=()
)


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a scratch folder under the shared checkpoint directory. It is deleted when the application exits.

    If no checkpoint directory is configured, falls back to a temporary directory in local mode only.
    """
    folder = _unique_scratch_path(spark, prefix)
    FileSystem(spark, folder).make_folder_until_exit(folder)
    return folder


def _unique_scratch_path(spark: SparkSession, prefix: str) -> str:
    root = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not is_local_mode(spark):
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        root = f"file:{tempfile.gettempdir()}/millrace-{uuid.uuid4().hex}"
        FileSystem(spark, root).make_folder_until_exit(root)
        spark.sparkContext.setCheckpointDir(root)
    return f"{root.rstrip('/')}/millrace/{prefix}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame,
    label: str,
    partition_by: str | None = None,
    outlive_block: bool = False,
) -> DataFrame:
    """Write ``rows`` to shared storage as Parquet and read them back.

    The result has truncated lineage, survives executor loss, and gives the planner accurate size statistics, so it is
    broadcast only when it is actually small. ``partition_by`` enables partition pruning on that column. The files are
    scoped to the innermost ``temporary_results`` block or, with ``outlive_block``, to that block's enclosing scope.
    """
    spark = rows.sparkSession
    scopes = _active_scopes.get()[: -1 if outlive_block else None]
    folder = (
        _unique_scratch_path(spark, label)
        if scopes
        else create_scratch_folder(spark, label)
    )
    if scopes:
        scopes[-1].append(folder)
    with default_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
        rows.write.parquet(folder, mode="append", partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def temporary_results(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the folders that ``materialize`` created for this block."""
    scratch_folders: list[str] = []
    token = _active_scopes.set((*_active_scopes.get(), scratch_folders))
    try:
        yield
    finally:
        _active_scopes.reset(token)
        for folder in scratch_folders:
            FileSystem(spark, folder).remove_folder(folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block. Lost partitions are recomputed from lineage."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
