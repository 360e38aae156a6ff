"""Catch-up and backfill jobs for unconsumed log messages. These jobs are safe to rerun at any time."""

import logging
from datetime import datetime
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from millrace.operators.messages import decode_messages, extract_event_types
from millrace.operators.offsets import (
    READER_KEYS,
    missed_messages,
    resolve_offsets_with_time_fallback,
    restart_positions,
    unread_messages,
)
from millrace.sinks.table import Batch, KeyedTable, Table
from millrace.sources.logs import Subscription
from millrace.streaming.job import StreamJob

logger = logging.getLogger(__name__)

_POSITIONS_SCHEMA = (
    "consumer STRING, topic STRING, partition_id BIGINT, position BIGINT"
)


class TimedSubscribers(StreamJob):
    """Streams a log into ``messages`` once per consumer, from its committed offsets or else from ``start_time``.

    Starting offsets are resolved on the first run and stored in ``starts``; later runs resume from the checkpoint. An
    out-of-range offset is reset to the start time, or fails the job if ``fall_back`` is false. Partitions added later
    are read from the beginning.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None,
        start_time: datetime,
        fall_back: bool = True,
    ):
        super().__init__(spark, folder, start_time=start_time.timestamp())
        self.start_time = start_time
        self.fall_back = fall_back
        self.subscribers = Table(spark, f"{self.folder}/subscribers")
        self.starts = Table(spark, f"{self.folder}/starts")
        self.messages = self._table("messages")

    def follow(
        self,
        log: Subscription,
        subscribers: DataFrame,
        positions: DataFrame | None = None,
        interval: str | None = None,
    ) -> Self:
        """Consume the log for each ``(consumer, topic)`` in ``subscribers``. The first run fixes the subscriber set."""
        if not self.starts.exists():
            positions = (
                self.spark.createDataFrame([], _POSITIONS_SCHEMA)
                if positions is None
                else positions
            )
            subscribers = self.subscribers.replace(
                subscribers.select("consumer", "topic").distinct()
            )
            offsets = resolve_offsets_with_time_fallback(
                log.read(self.spark), subscribers, positions, self.start_time
            )
            if not self.fall_back and (
                out_of_range := _select_offset_resets(offsets).first()
            ):
                raise ValueError(
                    f"a saved position is outside the log: {out_of_range.asDict()}"
                )
            for offset_reset in _select_offset_resets(
                self.starts.replace(offsets)
            ).toLocalIterator():
                logger.warning(
                    "%s falls back in %s, partition %d, from offset %d to %d",
                    *offset_reset,
                )
        return self.run(log.stream(self.spark, self.checkpoint), interval)

    def fallbacks(self) -> DataFrame:
        """Return each saved ``position`` that was outside the log, with the ``start_offset`` used in its place."""
        return _select_offset_resets(self.starts.read())

    def apply(self, df: DataFrame, batch: Batch) -> None:
        joined_df = (
            decode_messages(df)
            .join(self.subscribers.read(), "topic")
            .join(self.starts.read(), READER_KEYS, "left")
        )
        unread_df = joined_df.filter(
            col("log_offset") >= coalesce("start_offset", "log_offset")
        )
        reason = coalesce("reason", lit("no_position")).alias("reason")
        self.messages.append(
            unread_df.select(*READER_KEYS, "log_offset", reason, "message"), batch
        )


def _select_offset_resets(start_offsets: DataFrame) -> DataFrame:
    return start_offsets.filter(col("reason") == "out_of_range").select(
        *READER_KEYS, "position", "start_offset"
    )


class IncrementalExtract:
    """Appends each consumer's unread messages to ``messages``, then commits its new offsets to ``positions``.

    Each run first persists the offset ranges it plans to read. If it is interrupted, the next run completes the same
    plan, so no message is duplicated or skipped even if the log has grown in the meantime.
    """

    def __init__(self, spark: SparkSession, folder: str, max_behind: int | None = None):
        self.max_behind = max_behind
        self.plan = Table(spark, f"{folder}/plan")
        self.messages = Table(spark, f"{folder}/messages")
        self.positions = KeyedTable(spark, f"{folder}/positions", READER_KEYS)

    def run(self, log: DataFrame, initial_positions: DataFrame) -> DataFrame:
        """Extract and return unread messages, using ``initial_positions`` where no offset has been committed yet."""
        batch = self.positions.next_batch("extract")
        positions = initial_positions
        if self.positions.exists():
            positions = _override_positions(initial_positions, by=self.positions.read())
        plan = self.plan.replace(
            restart_positions(log, positions, self.max_behind), batch
        )
        unread_df = decode_messages(unread_messages(log, plan)).select(
            *READER_KEYS, "log_offset", "message"
        )
        extracted_df = self.messages.append(unread_df, batch)
        new_positions = plan.select(*READER_KEYS, col("end_offset").alias("position"))
        self.positions.replace(_override_positions(positions, by=new_positions), batch)
        return extracted_df


def _override_positions(positions: DataFrame, by: DataFrame) -> DataFrame:
    return by.unionByName(positions.join(by, READER_KEYS, "left_anti"))


def backfill_events(
    messages: DataFrame, ranges: DataFrame, target_table: Table
) -> DataFrame:
    """Append events that consumers missed to ``target_table``, skipping existing ones, and return the new rows."""
    missed_df = extract_event_types(
        missed_messages(messages, ranges)
    ).withColumnRenamed("message", "event_object")
    if target_table.exists():
        missed_df = missed_df.join(
            target_table.read(), ["consumer", "event_object"], "left_anti"
        )
    return target_table.append(missed_df)
