"""Ingest a log of JSON messages into a Parquet or database table, deduplicated by key."""

import logging
from abc import abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import Any, NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr, when
from pyspark.sql.streaming import StreamingQuery

from millrace.arguments import require_one_of
from millrace.functions.text import fingerprint
from millrace.operators.dedup import first_per_key, deduplicate_stream, latest_per_key
from millrace.operators.messages import (
    LOG_ORDER,
    UNKNOWN_ID,
    decode_messages,
    extract_api_events,
    extract_event_types,
    extract_page_views,
    extract_user_ids,
)
from millrace.scratch import cached
from millrace.settings import IngestSettings
from millrace.sinks.database import Database, DatabaseTable
from millrace.sinks.table import Batch, KeyedTable, Table
from millrace.sources.logs import Subscription
from millrace.streaming.job import StreamJob

logger = logging.getLogger(__name__)


class Feed(NamedTuple):
    """A message type: its parser, parse failure predicate, and default key and columns."""

    extract: Callable[[DataFrame, IngestSettings], DataFrame]
    failed: str
    text: str
    key: tuple[str, ...]
    columns: tuple[str, ...]

    def layout(self, settings: IngestSettings) -> tuple[list[str], list[str]]:
        """Return the target's key columns and full column list, applying any overrides from ``settings``."""
        key = settings.key or self.key
        columns = settings.columns or self.columns
        return list(key), [*(name for name in key if name not in columns), *columns]


FEEDS = {
    "events": Feed(
        extract=lambda messages, _: extract_event_types(messages),
        failed="event_type IS NULL",
        text="event_object",
        key=("event_object",),
        columns=("event_object", "event_type"),
    ),
    "user_events": Feed(
        extract=lambda messages, _: extract_user_ids(messages),
        failed=f"user_id = {UNKNOWN_ID}",
        text="event",
        key=("event",),
        columns=("user_id", "event"),
    ),
    "api_events": Feed(
        extract=lambda messages, settings: extract_api_events(
            messages, settings.time_unit
        ),
        failed="failure IS NOT NULL",
        text="event_object",
        key=("event_time", "event_type"),
        columns=("event_time", "event_type", "event_object"),
    ),
}


@dataclass(frozen=True)
class IngestReport:
    """Metrics for one run: messages with a non-null payload, full or partial parse failures, and rows written."""

    messages: int = 0
    parse_failures: int = 0
    written: int = 0

    @property
    def duplicates(self) -> int:
        """The number of messages dropped before writing. A keyed Parquet target deduplicates further on read."""
        return self.messages - self.written

    def __str__(self) -> str:
        return f"{self.messages} messages, {self.duplicates} duplicates, {self.parse_failures} parse failures"


class Ingestion(StreamJob):
    """Parses a topic's messages and stores one row per key. Malformed JSON is kept; null payloads are dropped.

    Each subclass implements a deduplication strategy; ``build_ingestion_job`` selects one based on the settings.
    """

    def __init__(self, spark: SparkSession, settings: IngestSettings):
        self.settings = settings
        self.feed = FEEDS[settings.feed]
        self.key, self.columns = self.feed.layout(settings)
        folder = settings.job_folder or f"{settings.table}/job"
        definition = {
            name: getattr(settings, name)
            for name in ("feed", "keep", "scope", "time_unit", "remember")
        }
        super().__init__(
            spark, folder, key=self.key, columns=self.columns, **definition
        )
        self.one_per_key = partial(
            first_per_key if settings.keep == "first" else latest_per_key,
            order=LOG_ORDER,
        )
        self.report = IngestReport()
        # Observed metrics arrive after the batch is written, so buffer row counts to add both to the report together.
        self._written_by_batch: dict[int, int] = {}
        self.checkpoint = self._choose_checkpoint()
        self.target = (
            self._database_target() if settings.database_url else self._parquet_target()
        )
        self.outputs.append(self.target)

    def follow_log(self, every: str | None = None) -> Self:
        """Ingest all available messages, or run until stopped if ``every`` is set. Progress is logged per batch."""
        settings = self.settings
        start = "earliest" if settings.rewind else settings.start
        subscription = Subscription(
            settings.log,
            [settings.topic],
            start,
            settings.max_per_batch,
            settings.log_options,
        )
        return self.run(subscription.stream(self.spark, self.checkpoint), every)

    def read(self) -> DataFrame:
        """Return the target's rows."""
        return self.target.read().select(self.columns)

    def prepare(self, stream: DataFrame) -> DataFrame:
        events = self.feed.extract(
            decode_messages(stream.dropna(subset="payload")), self.settings
        )
        events = events.withColumnRenamed("message", self.feed.text).observe(
            "ingestion",
            count("*").alias("messages"),
            count_if(expr(self.feed.failed)).alias("parse_failures"),
        )
        return events.select(
            *self.columns, *(name for name in LOG_ORDER if name not in self.columns)
        )

    def apply(self, rows: DataFrame, batch: Batch) -> None:
        self._written_by_batch[batch.number] = self._store(rows, batch).count()

    @abstractmethod
    def _store(self, df: DataFrame, batch: Batch) -> DataFrame:
        """Write a micro-batch to the target and return the rows written."""

    def _wait(self, query: StreamingQuery) -> None:
        last_batch_id, terminated = -1, False
        while not terminated:
            terminated = query.awaitTermination(timeout=2)
            for progress in query.recentProgress:
                if progress.batchId > last_batch_id and (
                    metrics := progress.observedMetrics.get("ingestion")
                ):
                    last_batch_id = progress.batchId
                    self.report = IngestReport(
                        messages=self.report.messages + metrics["messages"],
                        parse_failures=self.report.parse_failures
                        + metrics["parse_failures"],
                        written=self.report.written
                        + self._written_by_batch.pop(last_batch_id),
                    )
                    logger.info(
                        "%s after batch %d: %s",
                        self.settings.topic,
                        last_batch_id,
                        self.report,
                    )

    def _choose_checkpoint(self) -> str:
        """Return the latest checkpoint path, or a new one on rewind, leaving existing checkpoints intact."""
        folder = f"{self.folder}/checkpoints"
        n_existing = len(self._files.names(folder))
        return (
            f"{folder}/{n_existing if self.settings.rewind else max(n_existing - 1, 0)}"
        )

    def _parquet_target(self) -> Table | KeyedTable:
        return Table(self.spark, self.settings.table)

    def _database_target(self) -> DatabaseTable:
        settings = self.settings
        return DatabaseTable(
            self.spark,
            Database(settings.database_url, settings.database_properties),
            settings.table,
            keys=self.key,
            values=[name for name in self.columns if name not in self.key],
            rows_per_insert=settings.rows_per_insert,
            column_types=settings.column_types,
        )


class _AppendOnlyIngestion(Ingestion):
    """Deduplicates by payload fingerprint in the state store. Append-only, as the payload determines the whole row."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        events = super().prepare(stream).select(self.columns)
        return deduplicate_stream(
            events, identity=[self.feed.text], remember=self.settings.remember
        )

    def _store(self, df: DataFrame, batch: Batch) -> DataFrame:
        if (existing_fingerprints := self._inherited()) is not None:
            df = df.join(
                existing_fingerprints,
                fingerprint(df, [self.feed.text]) == col("_payload"),
                "left_anti",
            )
        return self.target.append(df, batch)

    def _inherited(self) -> DataFrame | None:
        """Return fingerprints of stored payloads that predate this checkpoint and so are not in its state store."""
        snapshot = Table(self.spark, f"{self.checkpoint}/inherited")
        empty_marker = f"{self.checkpoint}/began-empty"
        if snapshot.exists():
            return snapshot.read()
        if not self._files.exists(empty_marker):
            if self.target.exists():
                target_df = self.target.read()
                return snapshot.replace(
                    target_df.select(
                        fingerprint(target_df, [self.feed.text]).alias("_payload")
                    )
                )
            self._files.create_text(empty_marker, "")
        return None


class _TableDedupIngestion(Ingestion):
    """Deduplicates in the Parquet target, which stores log positions to select the first or latest row per key."""

    def _parquet_target(self) -> KeyedTable:
        return KeyedTable(
            self.spark, self.settings.table, self.key, merge=self.one_per_key
        )

    def _store(self, df: DataFrame, batch: Batch) -> DataFrame:
        return self.target.upsert(self.one_per_key(df, self.key), batch)


class _StateDedupIngestion(Ingestion):
    """Deduplicates by key in the state store, because a relational target has only the declared columns."""

    output_mode = "update"

    def prepare(self, stream: DataFrame) -> DataFrame:
        return self.one_per_key(super().prepare(stream), self.key)

    def _store(self, df: DataFrame, batch: Batch) -> DataFrame:
        return self.target.upsert(df, batch)


class _BatchDedupIngestion(Ingestion):
    """Deduplicates within each micro-batch. No state is kept, so a key can repeat across batches."""

    def _store(self, df: DataFrame, batch: Batch) -> DataFrame:
        return self.target.append(
            self.one_per_key(df, self.key).select(self.columns), batch
        )


def build_ingestion_job(spark: SparkSession, settings: IngestSettings) -> Ingestion:
    """Build the ingestion job for ``settings`` without starting it."""
    require_one_of(FEEDS, feed=settings.feed)
    feed = FEEDS[settings.feed]
    key, columns = feed.layout(settings)
    if (
        settings.scope == "table"
        and feed.text in key
        and {*LOG_ORDER, "msg_key"}.isdisjoint(columns)
    ):
        return _AppendOnlyIngestion(spark, settings)
    if settings.remember:
        raise ValueError(
            "remember applies only where the payload is the key of the whole table"
        )
    if settings.scope == "batch":
        return _BatchDedupIngestion(spark, settings)
    return (
        _StateDedupIngestion(spark, settings)
        if settings.database_url
        else _TableDedupIngestion(spark, settings)
    )


def ingest(
    spark: SparkSession,
    settings_file: str | None = None,
    every: str | None = None,
    **arguments: Any,
) -> Ingestion:
    """Run an ingestion job and return it, with its ``report`` and table. Keyword arguments override the settings file.

    See ``IngestSettings`` for the supported arguments, and ``Ingestion.follow_log`` for ``every``.
    """
    return build_ingestion_job(
        spark, IngestSettings.load(spark, settings_file, **arguments)
    ).follow_log(every)


class PageViewIngestion(StreamJob):
    """Appends valid page views to ``views`` and all other messages, with a rejection reason, to ``quarantine``."""

    def __init__(self, spark: SparkSession, folder: str | None):
        super().__init__(spark, folder)
        self.views = self._table("views")
        self.quarantine = self._table("quarantine")

    def prepare(self, stream: DataFrame) -> DataFrame:
        views = extract_page_views(
            decode_messages(stream.select("partition_id", "log_offset", "payload"))
        )
        return views.withColumn(
            "message", when(col("reason").isNotNull(), col("message"))
        )

    def apply(self, rows: DataFrame, batch: Batch) -> None:
        is_valid = col("reason").isNull()
        with cached(rows):
            self.views.append(rows.filter(is_valid).drop("reason", "message"), batch)
            self.quarantine.append(
                rows.filter(~is_valid).select(
                    "partition_id", "log_offset", "reason", "message"
                ),
                batch,
            )
