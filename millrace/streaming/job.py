"""Streaming jobs that write micro-batches to tables and recover safely from restarts."""

import json
import logging
import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import TimestampType

from millrace.files import FileSystem
from millrace.operators.joins import anti_join
from millrace.scratch import create_scratch_folder, temporary_results
from millrace.session import default_settings
from millrace.sinks.database import DatabaseTable
from millrace.sinks.table import Batch, KeyedTable, Table

logger = logging.getLogger(__name__)

# Keep streaming state on disk, off the executor heap. Row count tracking would add a read before every write.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query with the trigger interval ``every`` (e.g. "5 seconds"), or with ``availableNow`` if unset."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    with default_settings(spark, _ROCKSDB_STATE_SETTINGS):
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )


class StreamJob(ABC):
    """Base class for jobs that store their checkpoint and tables under ``folder``. Reusing a folder resumes the job.

    Without a folder, the job starts from scratch in a new one under ``spark.checkpoint.dir``. ``definition`` holds the
    settings that its tables depend on. Resuming with different settings is rejected to avoid mixing incompatible data.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str | None, **definition: object):
        self.spark = spark
        self.folder = folder or create_scratch_folder(spark, type(self).__name__)
        self.checkpoint = f"{self.folder}/checkpoint"
        self.outputs: list[Table | KeyedTable | DatabaseTable] = []
        self._files = FileSystem(spark, self.folder)
        self._definition = {"job": type(self).__name__, **definition}

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply transformations that run on the streaming DataFrame, such as stateful operators."""
        return stream

    @abstractmethod
    def apply(self, rows: DataFrame, batch: Batch) -> None:
        """Write one micro-batch of the prepared stream. Implementations must be idempotent."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the job in the background; see ``start_query``."""
        return self._start(self.prepare(stream), every)

    def run(self, stream: DataFrame, every: str | None = None) -> Self:
        """Run the job until it terminates. Output tables are created even if the stream is empty."""
        prepared_df = self.prepare(stream)
        query = self._start(prepared_df, every)
        try:
            self._wait(query)
        finally:
            query.stop()
        if not any(table.exists() for table in self.outputs):
            self.apply(
                self.spark.createDataFrame([], prepared_df.schema), Batch("setup", 0)
            )
        return self

    def _wait(self, query: StreamingQuery) -> None:
        query.awaitTermination()

    def _table(self, name: str) -> Table:
        self.outputs.append(table := Table(self.spark, f"{self.folder}/{name}"))
        return table

    def _keyed_table(
        self,
        name: str,
        keys: Sequence[str],
        merge: Callable[[DataFrame, Sequence[str]], DataFrame] | None = None,
    ) -> KeyedTable:
        self.outputs.append(
            table := KeyedTable(self.spark, f"{self.folder}/{name}", keys, merge)
        )
        return table

    def _start(self, prepared_df: DataFrame, every: str | None) -> StreamingQuery:
        self._files.claim(f"{self.folder}/job.json", **self._definition)
        writer = prepared_df.writeStream.outputMode(self.output_mode).foreachBatch(
            self._on_batch
        )
        return start_query(self.spark, writer, self.checkpoint, every)

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        start_time = time.monotonic()
        # Batch IDs reset with a new checkpoint, so scope them by query ID.
        batch = Batch(
            json.loads(self._files.read_text(f"{self.checkpoint}/metadata"))["id"],
            batch_id,
        )
        if any(table.holds(batch) for table in self.outputs):
            # Tables skip an already committed batch without evaluating it. Force evaluation so Spark's state advances.
            batch_df.write.format("noop").mode("append").save()
        with temporary_results(self.spark):
            self.apply(batch_df, batch)
        logger.info(
            "batch %d of %s took %.1f s",
            batch_id,
            self.folder,
            time.monotonic() - start_time,
        )


class AppendJob(StreamJob):
    """Appends each row of a stream to ``table`` exactly once, after an optional per-batch transformation ``step``.

    ``step`` is called for each micro-batch, so it reads the current version of any lookup table. The job can therefore
    also serve a stream of requests, with ``step`` computing the responses.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None,
        step: Callable[[DataFrame], DataFrame] | None = None,
    ):
        super().__init__(spark, folder)
        self.step = step
        self.table = self._table("rows")

    def apply(self, rows: DataFrame, batch: Batch) -> None:
        self.table.append(self.step(rows) if self.step else rows, batch)


class UpsertJob(StreamJob):
    """Upserts a streaming aggregate into ``table`` by ``keys``, writing only the keys that each batch changes.

    Pass a ``table`` with the same keys to store the aggregate in a database or outside the job's folder.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None,
        keys: Sequence[str],
        table: KeyedTable | DatabaseTable | None = None,
    ):
        super().__init__(spark, folder, keys=keys)
        self.table = table or KeyedTable(spark, f"{self.folder}/rows", keys)
        if self.table.keys != list(keys):
            raise ValueError(
                f"the table has the keys {self.table.keys}, not {list(keys)}"
            )
        self.outputs.append(self.table)

    def apply(self, rows: DataFrame, batch: Batch) -> None:
        self.table.upsert(rows, batch)


class Bounds(NamedTuple):
    """The minimum and maximum values of a column."""

    low: Column
    high: Column


def get_column_bounds(df: DataFrame, column: str) -> Bounds:
    """Return the min and max of an integer or timestamp column as literals, or nulls if ``df`` is empty.

    Literals allow predicate pushdown, so the Parquet scan can skip files outside a micro-batch's range.
    """
    is_timestamp = isinstance(df.schema[column].dataType, TimestampType)
    numeric_col = unix_micros(column) if is_timestamp else col(column)
    low, high = (
        lit(bound).cast("bigint")
        for bound in df.agg(F.min(numeric_col), F.max(numeric_col)).first()
    )
    return (
        Bounds(timestamp_micros(low), timestamp_micros(high))
        if is_timestamp
        else Bounds(low, high)
    )


def append_new_rows(table: Table, df: DataFrame, batch: Batch, along: str) -> DataFrame:
    """Append and return the distinct rows of ``df`` that are not already in ``table``.

    Only existing rows within the batch's min/max range of the column ``along`` are scanned.
    """
    new_df = df.distinct()
    existing_df = table.before(batch)
    if existing_df is not None:
        new_df = anti_join(
            new_df,
            existing_df.filter(col(along).between(*get_column_bounds(df, along))),
            df.columns,
        )
    return table.append(new_df, batch)
