"""Jobs that ingest messages from the log into tables, files, a database or another log."""

from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from millrace.functions.text import decode_utf8
from millrace.operators.messages import (
    decode_messages,
    extract_api_events,
    extract_event_types,
)
from millrace.operators.offsets import (
    distinct_within_bins,
    latest_attempt_ranges,
    replay_ranges,
    estimate_replay_tasks,
)
from millrace.plans.inputs import (
    API_TOPIC,
    PAGE_TOPIC,
    filter_by_topic,
    read_topic_messages,
    read_topic_stream,
)
from millrace.plans.sql import (
    API_EVENTS_SQL,
    FINAL_RANGES_SQL,
    IN_RANGE_SQL,
    MESSAGES_SQL,
    PAGE_VIEWS_SQL,
)
from millrace.scratch import materialize, create_scratch_folder
from millrace.settings import IngestSettings, read_settings
from millrace.sinks.database import Database, DatabaseTable, session_database
from millrace.sinks.exports import DelimitedTable, PartitionedTable
from millrace.sources.datasets import dataset_path, read_stream, read_table
from millrace.sources.logs import Subscription
from millrace.streaming.horizon import HorizonDedup
from millrace.streaming.ingestion import PageViewIngestion, build_ingestion_job
from millrace.streaming.relay import TAILED_SCHEMA, publish, tail
from millrace.streaming.sessions import SessionSummaries

SETTINGS_FILE = f"file:{Path(__file__).resolve().with_suffix('.toml')}"


def _run_ingestion(
    spark: SparkSession,
    data_dir: str,
    table: str | None,
    settings_file: str | None = None,
    **arguments: object,
) -> DataFrame:
    """Ingest the archived log. Arguments override ``settings_file``, which overrides the shared defaults."""
    paths = {
        "log": dataset_path(data_dir, "message_log"),
        "table": create_scratch_folder(spark, "ingested"),
    }
    defaults = read_settings(spark, SETTINGS_FILE) | paths
    settings = IngestSettings.load(
        spark, settings_file, defaults=defaults, table=table, **arguments
    )
    return build_ingestion_job(spark, settings).follow_log().read()


def ingest_events(
    spark: SparkSession,
    data_dir: str,
    *,
    topic: str | None = None,
    table: str | None = None,
    start: str | None = None,
    rewind: bool | None = None,
    settings_file: str | None = None,
) -> DataFrame:
    """Stream raw JSON events and their event types into a table, deduplicated by payload.

    Payloads are compared as text. Unparseable payloads are stored with a null type, and null payloads are skipped.
    The job logs message, duplicate and parse failure counts. See ``IngestSettings`` for the arguments.
    """
    return _run_ingestion(
        spark,
        data_dir,
        table,
        settings_file,
        feed="events",
        topic=topic,
        start=start,
        rewind=rewind,
    )


INGEST_EVENTS_SQL = f"""WITH {API_EVENTS_SQL}
SELECT DISTINCT message AS event_object, own_type AS event_type FROM api WHERE message IS NOT NULL
"""


def ingest_user_events(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str | None = None,
    settings_file: str | None = None,
) -> DataFrame:
    """Stream raw JSON events and their user IDs (-1 if unknown) into a table, deduplicated by payload.

    ``settings_file`` can set the topic, the table and any other ``IngestSettings`` option.
    """
    return _run_ingestion(spark, data_dir, table, settings_file, feed="user_events")


INGEST_USER_EVENTS_SQL = f"""WITH {API_EVENTS_SQL}
SELECT DISTINCT user_id, message AS event FROM api WHERE message IS NOT NULL
"""


def ingest_first_user_event(
    spark: SparkSession, data_dir: str, *, table: str | None = None
) -> DataFrame:
    """Stream the log into a table that keeps each user's first event.

    Events are ordered by arrival time, partition and offset. Messages without a valid user ID are grouped as user -1.
    """
    return _run_ingestion(spark, data_dir, table, feed="user_events", key=["user_id"])


INGEST_FIRST_USER_EVENT_SQL = f"""WITH {API_EVENTS_SQL}
SELECT user_id, message AS event FROM api WHERE message IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY arrived_at, partition_id, log_offset) = 1
"""


def upsert_latest_user_event(
    spark: SparkSession, data_dir: str, *, table: str | None = None
) -> DataFrame:
    """Upsert each user's latest event from the stream; an older message never overwrites a newer one."""
    columns = ["user_id", "arrived_at", "event"]
    return _run_ingestion(
        spark,
        data_dir,
        table,
        feed="user_events",
        key=["user_id"],
        columns=columns,
        keep="latest",
    )


UPSERT_LATEST_USER_EVENT_SQL = f"""WITH {API_EVENTS_SQL}
SELECT user_id, arrived_at, message AS event FROM api WHERE message IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY arrived_at DESC, partition_id DESC, log_offset DESC) = 1
"""


def ingest_api_events(
    spark: SparkSession,
    data_dir: str,
    *,
    topic: str | None = None,
    table: str | None = None,
    key: Sequence[str] = ("event_time", "event_type"),
) -> DataFrame:
    """Stream API events into a table, keeping the first payload for each event time and type.

    Null keys compare equal, so completely unparseable messages are deduplicated to one row. ``dedup_key_audit``
    reports how many distinct payloads a given ``key`` drops.
    """
    return _run_ingestion(
        spark, data_dir, table, feed="api_events", topic=topic, key=key
    )


INGEST_API_EVENTS_SQL = f"""WITH {API_EVENTS_SQL}
SELECT event_time, event_type, message AS event_object FROM api WHERE message IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_time, event_type ORDER BY arrived_at, partition_id, log_offset) = 1
"""


def ingest_session_events(
    spark: SparkSession, data_dir: str, *, table: str | None = None
) -> DataFrame:
    """Stream API events into a table, keeping the first message for each session ID and event ID.

    This key also deduplicates resent events whose payload changed. All columns of a row come from the same message.
    """
    return _run_ingestion(
        spark, data_dir, table, feed="api_events", key=["app_session_id", "event_id"]
    )


INGEST_SESSION_EVENTS_SQL = f"""WITH {API_EVENTS_SQL}
SELECT app_session_id, event_id, event_time, event_type, message AS event_object FROM api WHERE message IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY app_session_id, event_id ORDER BY arrived_at, partition_id, log_offset) = 1
"""


def ingest_page_views(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Stream page views into a typed table, quarantining invalid messages instead of failing.

    Valid messages are not deduplicated. Invalid ones are written to the job's ``quarantine`` table with a reason.
    """
    messages = filter_by_topic(
        read_stream(spark, data_dir, "message_log", spread=True), PAGE_TOPIC
    )
    return PageViewIngestion(spark, folder).run(messages).views.read()


INGEST_PAGE_VIEWS_SQL = f"""WITH {PAGE_VIEWS_SQL}
SELECT partition_id, log_offset, view_second, visitor, page_name FROM views
"""


def dedup_within_horizon(
    spark: SparkSession, data_dir: str, *, folder: str | None = None, seconds: int = 600
) -> DataFrame:
    """Deduplicate streamed events by payload, expiring each payload's state ten minutes after it was last kept.

    Dropped duplicates do not refresh the TTL, so a continually resent payload is emitted about once every ``seconds``.
    """
    offset_cols = ["partition_id", "log_offset"]
    messages = read_topic_stream(spark, data_dir, API_TOPIC).dropna(subset="message")
    job = HorizonDedup(
        spark,
        folder,
        keys=["event_object"],
        time="arrived_at",
        ties=offset_cols,
        seconds=seconds,
    )
    return job.run(
        messages.select(
            *offset_cols, "arrived_at", col("message").alias("event_object")
        )
    ).kept()


DEDUP_WITHIN_HORIZON_SQL = f"""WITH RECURSIVE {MESSAGES_SQL},
instants AS MATERIALIZED (
    SELECT partition_id, log_offset, arrived_at, message
    FROM messages WHERE topic = '{API_TOPIC}' AND message IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY message, arrived_at ORDER BY partition_id, log_offset) = 1
),
kept AS (
    SELECT message, min(arrived_at) AS arrived_at FROM instants GROUP BY message
    UNION ALL
    SELECT i.message, min(i.arrived_at) FROM kept k
    JOIN instants i ON i.message = k.message AND epoch_us(i.arrived_at) > epoch_us(k.arrived_at) + 600000000
    GROUP BY i.message
)
SELECT partition_id, log_offset, arrived_at, message AS event_object FROM instants JOIN kept USING (message, arrived_at)
"""


def load_event_batches_database(
    spark: SparkSession,
    data_dir: str,
    *,
    url: str | None = None,
    table: str = "event_batches",
    rows_per_insert: int = 50,
    rows_per_transaction: int = 2_000_000,
) -> DataFrame:
    """Load each recorded event batch into a database table once, deduplicating within the batch.

    A batch contains the messages read by the latest attempt of a consumer's ``txid``. Already loaded batches are
    skipped, so the job is idempotent. Uses ``session_database`` if no JDBC ``url`` is given.
    """
    ranges = materialize(
        latest_attempt_ranges(
            filter_by_topic(read_table(spark, data_dir, "batch_ranges"), API_TOPIC)
        ),
        "final-ranges",
    )
    messages = read_topic_messages(spark, data_dir, API_TOPIC)
    key_cols = ["consumer", "txid", "message"]
    n_tasks = estimate_replay_tasks(messages, ranges)
    batches = distinct_within_bins(
        replay_ranges(messages, ranges, n_tasks), key_cols
    ).repartition(n_tasks, *key_cols)
    events = extract_event_types(batches.dropna(subset="message").distinct())
    target = DatabaseTable(
        spark,
        Database(url) if url else session_database(spark),
        table,
        keys=["consumer", "txid", "event_object"],
        values=["event_type"],
        rows_per_insert=rows_per_insert,
    )
    target.append_batches(
        events.withColumnRenamed("message", "event_object"),
        "consumer",
        "txid",
        rows_per_transaction,
    )
    return target.read()


LOAD_EVENT_BATCHES_DATABASE_SQL = f"""WITH {API_EVENTS_SQL}, {FINAL_RANGES_SQL}
SELECT DISTINCT consumer, txid, message AS event_object, own_type AS event_type
FROM api m JOIN final_ranges r ON {IN_RANGE_SQL} WHERE message IS NOT NULL
"""


def tail_topics(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    topics: Sequence[str] = (),
    start: str = "earliest",
    max_per_batch: int | None = None,
) -> DataFrame:
    """Consume every log partition from the earliest offset and return the messages as text.

    Invalid UTF-8 is replaced with U+FFFD. See ``Subscription`` for the arguments. The ``tail`` command prints the
    same output to the console.
    """
    folder = folder or create_scratch_folder(spark, "tail")
    subscription = Subscription(
        dataset_path(data_dir, "message_log"), topics, start, max_per_batch
    )
    tail(
        spark, subscription, f"{folder}/checkpoint", output=f"{folder}/messages"
    ).awaitTermination()
    return spark.read.schema(TAILED_SCHEMA).parquet(f"{folder}/messages")


TAIL_TOPICS_SQL = (
    f"WITH {MESSAGES_SQL} SELECT topic, partition_id, log_offset, message FROM messages"
)


def _publish_by_session(
    spark: SparkSession, data_dir: str, folder: str, topic: str
) -> Subscription:
    """Publish the API events added since the last checkpoint in ``folder``, and return a subscription to ``topic``."""
    checkpoint = f"{folder}/checkpoint"
    messages = Subscription(dataset_path(data_dir, "message_log"), [API_TOPIC]).stream(
        spark, checkpoint
    )
    events = extract_api_events(decode_messages(messages.dropna(subset="payload")))
    keyed_events = events.select(col("app_session_id").alias("key"), "message")
    publish(keyed_events, f"{folder}/log", topic, checkpoint).awaitTermination()
    return Subscription(f"{folder}/log", [topic])


def republish_api_events(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    out_topic: str = "api_by_session",
) -> DataFrame:
    """Publish the API events to another topic, keyed by session where there is one, and read that topic back.

    With that key a consumer finds all of a session in one partition. Only messages without a payload are left out.
    """
    subscription = _publish_by_session(
        spark,
        data_dir,
        folder or create_scratch_folder(spark, "republished"),
        out_topic,
    )
    return subscription.read(spark).select(
        col("topic").alias("out_topic"),
        decode_utf8("msg_key").alias("out_key"),
        decode_utf8("payload").alias("message"),
    )


REPUBLISH_API_EVENTS_SQL = f"""WITH {API_EVENTS_SQL}
SELECT 'api_by_session' AS out_topic, app_session_id AS out_key, message FROM api WHERE message IS NOT NULL
"""


def chained_topic_sessions(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Chain two streaming jobs through a topic: one keys API events by session, the other aggregates each session.

    The jobs share only the topic, and each has its own checkpoint under ``folder``. Each session row has total and
    distinct message counts and the first and last event time. Unkeyed messages are grouped under the null key.
    """
    folder = folder or create_scratch_folder(spark, "chained")
    subscription = _publish_by_session(
        spark, data_dir, f"{folder}/publisher", "api_by_session"
    )
    subscriber = SessionSummaries(spark, f"{folder}/subscriber")
    return subscriber.run(
        subscription.stream(spark, subscriber.checkpoint)
    ).sessions.read()


CHAINED_TOPIC_SESSIONS_SQL = f"""WITH {API_EVENTS_SQL}
SELECT app_session_id AS session_key, count(*) AS n_messages, count(DISTINCT message) AS n_events,
    min(event_time) AS first_time, max(event_time) AS last_time
FROM api WHERE message IS NOT NULL GROUP BY ALL
"""


def export_events_delimited(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    delimiter: str = "|",
) -> DataFrame:
    """Export events as pipe-delimited files for bulk loading, and read them back to show the round trip is lossless.

    Each message is written as one line of ``<folder>/current/part-*``, in SQL ``COPY`` text format. Rerunning with
    the same ``folder`` overwrites those files.
    """
    events = extract_event_types(read_topic_messages(spark, data_dir, API_TOPIC))
    records = events.select(
        "partition_id", "log_offset", "event_type", col("message").alias("event_object")
    )
    return DelimitedTable(
        spark, folder or create_scratch_folder(spark, "export"), delimiter
    ).replace(records)


EXPORT_EVENTS_DELIMITED_SQL = f"""WITH {API_EVENTS_SQL}
SELECT partition_id, log_offset, own_type AS event_type, message AS event_object FROM api
"""


def split_events_by_type(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Write API events partitioned by event type, so each type can be read separately, and read them back.

    Messages without a type are dropped and duplicates are kept. ``PartitionedTable.read_one`` reads a single type.
    """
    events = extract_api_events(read_topic_messages(spark, data_dir, API_TOPIC)).dropna(
        subset="event_type"
    )
    table = PartitionedTable(
        spark, folder or create_scratch_folder(spark, "by-type"), "event_type"
    )
    return table.replace(events.select("event_type", col("message").alias("event")))


SPLIT_EVENTS_BY_TYPE_SQL = f"""WITH {API_EVENTS_SQL}
SELECT event_type, message AS event FROM api WHERE event_type IS NOT NULL
"""
