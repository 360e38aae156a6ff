"""Forward messages to the console, a folder, or another log."""

import json
import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    now,
    pmod,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from millrace.arguments import require_at_least
from millrace.files import FileSystem
from millrace.operators.messages import decode_messages
from millrace.operators.offsets import PARTITION_KEYS, log_bounds
from millrace.operators.ordered import fixed_blocks, aggregate_preceding
from millrace.scratch import cached, materialize
from millrace.sinks.table import Batch, KeyedTable
from millrace.sources.datasets import SCHEMAS
from millrace.sources.logs import KAFKA_SCHEME, LOG_COLUMNS, Subscription
from millrace.streaming.job import StreamJob, start_query

CONSOLE = "console"
TAILED_SCHEMA = "topic STRING, partition_id BIGINT, log_offset BIGINT, message STRING"

_ADDRESS = [*PARTITION_KEYS, "log_offset"]
_ROWS_PER_PAGE = 10_000
_ROWS_PER_BLOCK = 1 << 20


def tail(
    spark: SparkSession,
    subscription: Subscription,
    checkpoint: str,
    output: str = CONSOLE,
    every: str | None = None,
) -> StreamingQuery:
    """Start streaming a log's messages as text to the Parquet folder ``output`` or to the console.

    Parquet output is exactly-once. Console output is one JSON line per message; a batch is reprinted only if it was
    interrupted while printing.
    """
    writer = (
        decode_messages(subscription.stream(spark, checkpoint))
        .select(*_ADDRESS, "message")
        .writeStream
    )
    if output == CONSOLE:
        writer = writer.foreachBatch(_print_batch)
    else:
        writer = writer.format("parquet").option("path", output)
    return start_query(spark, writer, checkpoint, every)


def _print_batch(messages: DataFrame, _: int) -> None:
    """Print messages sorted by topic, partition and offset, fetching one page at a time to bound driver memory."""
    with cached(messages):
        pages = messages.repartitionByRange(
            max(math.ceil(messages.count() / _ROWS_PER_PAGE), 1), *_ADDRESS
        )
        for row in pages.sortWithinPartitions(_ADDRESS).toLocalIterator():
            print(json.dumps(row.asDict(), ensure_ascii=False), flush=True)


def publish(
    stream: DataFrame,
    location: str,
    topic: str,
    checkpoint: str,
    every: str | None = None,
    partitions: int = 16,
) -> StreamingQuery:
    """Start publishing the ``message`` column to ``topic``, keyed by the ``key`` column if present.

    ``location`` is either ``kafka://host:port`` (at-least-once delivery) or a folder with ``partitions`` log partitions
    (exactly-once delivery). Both can be read through a ``Subscription``. A failed send fails the batch.
    """
    spark = stream.sparkSession
    key = col("key") if "key" in stream.columns else lit(None)
    records = stream.select(
        lit(topic).alias("topic"),
        key.cast("binary").alias("key"),
        col("message").cast("binary").alias("value"),
    )
    if not location.startswith(KAFKA_SCHEME):
        return _FolderPublisher(spark, checkpoint, location, topic, partitions).start(
            records, every
        )
    FileSystem(spark, checkpoint).claim(
        f"{checkpoint}/publication.json", log=location, topic=topic
    )
    writer = records.writeStream.format("kafka").option(
        "kafka.bootstrap.servers", location.removeprefix(KAFKA_SCHEME)
    )
    return start_query(spark, writer, checkpoint, every)


class _FolderPublisher(StreamJob):
    """Appends to a file-based log, hash-partitioning messages by key and assigning sequential offsets per partition.

    Each batch is written in full to a hidden staging folder before its files are moved into the log. Retries reuse the
    staged files, so nothing is published twice. A log supports only one publisher at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        checkpoint: str,
        location: str,
        topic: str,
        partitions: int,
    ):
        require_at_least(1, partitions=partitions)
        self.location = location
        self.partitions = partitions
        self._log_files = FileSystem(spark, location)
        super().__init__(
            spark,
            checkpoint,
            log=self._log_files.uri(location),
            topic=topic,
            partitions=partitions,
        )
        self.checkpoint = checkpoint
        self.bounds = KeyedTable(spark, f"{location}/_bounds", PARTITION_KEYS)
        self.outputs.append(self.bounds)
        self._log_files.claim(f"{location}/_log.json", partitions=partitions)

    def apply(self, rows: DataFrame, batch: Batch) -> None:
        fs = self._log_files
        staging_path = f"{self.location}/_drafts/{batch.writer}-{batch.number}"
        log_records = self._addressed(rows, batch)
        if not fs.exists(staging_path):
            log_records.write.parquet(temp_path := f"{staging_path}-{uuid.uuid4().hex}")
            fs.move(temp_path, staging_path)
        staged_df = self.spark.read.schema(SCHEMAS["message_log"]).parquet(staging_path)
        self.bounds.upsert(log_bounds(staged_df).drop("earliest_offset"), batch)
        for name in fs.names(staging_path):
            if name.startswith("part-"):
                fs.move(
                    f"{staging_path}/{name}",
                    f"{self.location}/{batch.number:012d}-{name}",
                )

    def _addressed(self, records: DataFrame, batch: Batch) -> DataFrame:
        partition = pmod(xxhash64(coalesce("msg_key", "payload")), lit(self.partitions))
        metadata_cols = {
            "partition_id": partition,
            "arrived_at": now(),
            "sent": monotonically_increasing_id(),
        }
        df = materialize(
            records.toDF("topic", "msg_key", "payload").withColumns(metadata_cols),
            "sent",
        )
        indexed = aggregate_preceding(
            df,
            PARTITION_KEYS,
            ["sent"],
            fixed_blocks("sent", _ROWS_PER_BLOCK),
            nth=(F.sum, lit(1)),
        )
        offset = coalesce("nth", lit(0))
        if (end_offsets := self.bounds.before(batch)) is not None:
            indexed = indexed.join(end_offsets, PARTITION_KEYS, "left")
            offset = offset + coalesce("end_offset", lit(0))
        return indexed.withColumn("log_offset", offset).select(LOG_COLUMNS)
