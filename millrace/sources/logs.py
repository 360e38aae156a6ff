"""Partitioned message logs: Kafka topics, or a Parquet archive of them.

Both sources return the columns ``topic, partition_id, log_offset, arrived_at, msg_key, payload``.
"""

import json
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from millrace.arguments import parse_instant, require_at_least, require_one_of
from millrace.files import FileSystem
from millrace.operators.offsets import (
    PARTITION_KEYS,
    covering_ranges,
    offsets_at_time,
    replay_ranges,
)
from millrace.sinks.table import Table
from millrace.sources.datasets import (
    SCHEMAS,
    read_parquet_stream,
    repartition_for_parallelism,
)

KAFKA_SCHEME = "kafka://"
START_POSITIONS = ("earliest", "latest")
LOG_COLUMNS = [
    "topic",
    "partition_id",
    "log_offset",
    "arrived_at",
    "msg_key",
    "payload",
]


@dataclass(frozen=True)
class Subscription:
    """Read configuration for the log at ``location``, either ``kafka://host:port[,host:port]`` or an archive path.

    Empty ``topics`` subscribes to all topics. ``start`` is ``earliest``, ``latest`` or an ISO timestamp, and applies
    only to a job's first run; later runs resume from the checkpoint. If the checkpointed offset has expired in Kafka,
    the job resets to the earliest offset, or fails when ``fall_back`` is false. ``max_per_batch`` limits messages for
    Kafka and files for an archive. ``options`` are passed to the Kafka source.
    """

    location: str
    topics: Sequence[str] = ()
    start: str = "earliest"
    max_per_batch: int | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    fall_back: bool = True

    def __post_init__(self) -> None:
        if self.start[:1].isdigit():
            parse_instant(start=self.start)
        else:
            require_one_of(START_POSITIONS, start=self.start)
        if self.max_per_batch is not None:
            require_at_least(1, max_per_batch=self.max_per_batch)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the subscribed topics as a batch."""
        if self._is_kafka:
            return _read_kafka(
                spark,
                self._kafka_options(
                    self._topic_option() | {"startingOffsets": "earliest"}
                ),
            )
        return self._of_topics(
            spark.read.schema(SCHEMAS["message_log"]).parquet(self.location)
        )

    def replay(self, ranges: DataFrame) -> DataFrame:
        """Join the offset ``ranges`` to their messages, fetching only offsets within their overall bounds."""
        spark = ranges.sparkSession
        if self._is_kafka and (partition_ranges := covering_ranges(ranges).collect()):
            return replay_ranges(
                _read_kafka(spark, self.kafka_replay_options(partition_ranges)), ranges
            )
        return replay_ranges(self.read(spark), ranges)

    def stream(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        """Stream the subscribed topics for the job that stores its offsets under ``checkpoint``.

        Offsets are specific to a log and a set of topics, so a checkpoint created for different ones is rejected.
        """
        log_uri = (
            self.location
            if self._is_kafka
            else FileSystem(spark, self.location).uri(self.location)
        )
        fs = FileSystem(spark, checkpoint)
        is_first_run = not fs.exists(f"{checkpoint}/metadata")
        if is_first_run and not self._is_kafka:
            self._require_log_columns(spark)
        fs.claim(
            f"{checkpoint}/subscription.json",
            log=log_uri,
            topics=sorted(set(self.topics)),
        )
        if self._is_kafka:
            return from_kafka(
                spark.readStream.format("kafka").options(**self.kafka_options()).load()
            )

        archive = read_parquet_stream(
            spark, self.location, SCHEMAS["message_log"], self.max_per_batch
        )
        messages = repartition_for_parallelism(self._of_topics(archive), self.location)
        start_offsets = Table(spark, f"{checkpoint}/start")
        if is_first_run and self.start != "earliest" and not start_offsets.exists():
            start_time = (
                None if self.start == "latest" else parse_instant(start=self.start)
            )
            start_offsets.replace(
                offsets_at_time(self.read(spark), start_time).select(
                    *PARTITION_KEYS, "time_offset"
                )
            )
        if not start_offsets.exists():
            return messages
        is_new = col("time_offset").isNull() | (col("log_offset") >= col("time_offset"))
        return (
            messages.join(start_offsets.read(), PARTITION_KEYS, "left")
            .filter(is_new)
            .select(messages.columns)
        )

    def kafka_options(self) -> dict[str, str]:
        """Return the Spark Kafka source options for this subscription."""
        options = self._topic_option()
        if self.start in START_POSITIONS:
            options["startingOffsets"] = self.start
        else:
            options["startingTimestamp"] = str(
                round(parse_instant(start=self.start).timestamp() * 1000)
            )
            options["startingOffsetsByTimestampStrategy"] = "latest"
        if self.max_per_batch:
            options["maxOffsetsPerTrigger"] = str(self.max_per_batch)
        return self._kafka_options(options)

    def kafka_replay_options(self, partition_ranges: Iterable[Row]) -> dict[str, str]:
        """Return Kafka options that fetch only the given ``covering_ranges`` rows (one per partition)."""
        start_offsets = defaultdict(dict)
        end_offsets = defaultdict(dict)
        for topic, partition, start, end in partition_ranges:
            # Clamp to zero because negative offsets are sentinels for "earliest" and "latest".
            start_offsets[topic][partition], end_offsets[topic][partition] = max(
                start, 0
            ), max(end, 0)
        assignment = {
            topic: list(partitions) for topic, partitions in start_offsets.items()
        }
        range_options = {
            "assign": assignment,
            "startingOffsets": start_offsets,
            "endingOffsets": end_offsets,
        }
        return self._kafka_options(
            {name: json.dumps(value) for name, value in range_options.items()}
        )

    @property
    def _is_kafka(self) -> bool:
        return self.location.startswith(KAFKA_SCHEME)

    def _kafka_options(self, read_options: dict[str, str]) -> dict[str, str]:
        servers = self.location.removeprefix(KAFKA_SCHEME)
        fail_on_data_loss = json.dumps(not self.fall_back)
        return {
            "kafka.bootstrap.servers": servers,
            "failOnDataLoss": fail_on_data_loss,
            **read_options,
            **self.options,
        }

    def _topic_option(self) -> dict[str, str]:
        return (
            {"subscribe": ",".join(self.topics)}
            if self.topics
            else {"subscribePattern": ".*"}
        )

    def _of_topics(self, messages: DataFrame) -> DataFrame:
        messages = messages.select(LOG_COLUMNS)
        return (
            messages.filter(col("topic").isin(*self.topics))
            if self.topics
            else messages
        )

    def _require_log_columns(self, spark: SparkSession) -> None:
        """Reject archives with missing log columns, which would be read as null. An empty directory is accepted."""
        try:
            actual_columns = spark.read.parquet(self.location).columns
        except AnalysisException as error:
            if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
                return
            raise
        if missing := [name for name in LOG_COLUMNS if name not in actual_columns]:
            raise ValueError(
                f"{self.location} is not a log: it lacks {', '.join(missing)}"
            )


def _read_kafka(spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
    return from_kafka(spark.read.format("kafka").options(**options).load())


def from_kafka(records: DataFrame) -> DataFrame:
    """Map records from Spark's Kafka source to the message log schema."""
    return records.select(
        "topic",
        col("partition").cast("bigint").alias("partition_id"),
        col("offset").alias("log_offset"),
        col("timestamp").alias("arrived_at"),
        col("key").alias("msg_key"),
        col("value").alias("payload"),
    )
