"""Jobs that decode the message log, audit its data quality and report on API events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from millrace.functions.times import utc_date
from millrace.operators import audits, messages
from millrace.operators.counts import count_by_key
from millrace.operators.ranking import top_n
from millrace.plans.inputs import API_TOPIC, PAGE_TOPIC, read_topic_messages
from millrace.plans.sql import (
    API_EVENTS_SQL,
    MESSAGES_SQL,
    PAGE_VIEWS_SQL,
    slot_sql,
    text_sql,
)
from millrace.sources.datasets import read_stream, read_table
from millrace.streaming.resends import ResendCounts


def _read_api_events(
    spark: SparkSession, data_dir: str, time_unit: str = "seconds"
) -> DataFrame:
    return messages.extract_api_events(
        read_topic_messages(spark, data_dir, API_TOPIC), time_unit
    )


def _read_distinct_api_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and parse API payloads; ``copies`` holds each payload's delivery count."""
    payloads = read_topic_messages(spark, data_dir, API_TOPIC).dropna(subset="message")
    return messages.extract_api_events(count_by_key(payloads, ["message"], "copies"))


def decode_keyed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all keys and payloads in the log to strings, and flag whether each message has a key.

    An empty key counts as a key. Invalid UTF-8 bytes are replaced with U+FFFD; nothing else is changed or dropped.
    """
    decoded = messages.decode_keyed_messages(read_table(spark, data_dir, "message_log"))
    return decoded.select(
        "topic", "partition_id", "log_offset", "keyed", "key_text", "message"
    )


DECODE_KEYED_MESSAGES_SQL = f"""WITH {MESSAGES_SQL}
SELECT topic, partition_id, log_offset, msg_key IS NOT NULL AS keyed, {text_sql("msg_key")} AS key_text, message
FROM messages
"""


def extract_api_events(
    spark: SparkSession, data_dir: str, *, time_unit: str = "seconds"
) -> DataFrame:
    """Parse each API message into a typed row, using defaults for the first malformed field and all later fields.

    No messages are dropped: ids default to -1 and other fields to null. ``time_unit`` is the unit of the epoch value
    in ``/Date(n)/``, either ``seconds`` or ``milliseconds``.
    """
    fields = ["user_id", "app_session_id", "event_id", "event_type", "event_time"]
    events = _read_api_events(spark, data_dir, time_unit)
    return events.select(
        "partition_id", "log_offset", *fields, col("message").alias("event")
    )


EXTRACT_API_EVENTS_SQL = f"""WITH {API_EVENTS_SQL}
SELECT partition_id, log_offset, user_id, app_session_id, event_id, event_type, event_time, message AS event FROM api
"""


def page_view_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the page-view messages that fail validation, with the reason and the raw text.

    The reason is the first of ``not_json``, ``bad_time`` and ``bad_pagename`` that applies. An invalid user id does not
    cause a rejection.
    """
    views = messages.extract_page_views(
        read_topic_messages(spark, data_dir, PAGE_TOPIC)
    )
    return views.dropna(subset="reason").select(
        "partition_id", "log_offset", "reason", "message"
    )


PAGE_VIEW_REJECTS_SQL = f"""WITH {PAGE_VIEWS_SQL}
SELECT partition_id, log_offset,
    CASE WHEN doc IS NULL THEN 'not_json' WHEN view_second IS NULL THEN 'bad_time' ELSE 'bad_pagename' END AS reason,
    message
FROM page_messages WHERE view_second IS NULL OR page_name IS NULL
"""


def api_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count API messages by arrival date and first parse failure, to identify faulty producers.

    The failure is ``not_json``, a JSON field name, ``date`` or ``none``, so each day's counts sum to its message total.
    """
    outcomes = _read_api_events(spark, data_dir).select(
        utc_date("arrived_at").alias("arrival_day"), "failure"
    )
    return count_by_key(
        outcomes.fillna("none", "failure"), ["arrival_day", "failure"], "n_messages"
    )


API_PARSE_FAILURES_SQL = f"""WITH {API_EVENTS_SQL}
SELECT make_timestamp(epoch_us(arrived_at))::DATE AS arrival_day,
    CASE WHEN doc IS NULL THEN 'not_json'
        WHEN stop < 6 THEN ['userId', 'appSessionId', 'eventId', 'eventType', 'timestamp'][stop]
        WHEN event_time IS NULL THEN 'date' ELSE 'none' END AS failure,
    count(*) AS n_messages
FROM api GROUP BY ALL
"""


def ingest_throughput(
    spark: SparkSession, data_dir: str, *, every: int = 5
) -> DataFrame:
    """Report each topic's message count, running total and cumulative mean rate at five-second intervals.

    The rate is measured from the topic's first interval. Empty intervals produce no row but count toward elapsed time.
    """
    return audits.throughput(
        read_table(spark, data_dir, "message_log"), ["topic"], "arrived_at", every
    )


INGEST_THROUGHPUT_SQL = f"""
WITH ticks AS (SELECT topic, {slot_sql("arrived_at", 5)} AS tick, count(*) AS n_messages FROM message_log GROUP BY ALL),
totals AS (
    SELECT *, (sum(n_messages) OVER so_far)::BIGINT AS total_messages, tick + 5 - min(tick) OVER so_far AS elapsed
    FROM ticks WINDOW so_far AS (PARTITION BY topic ORDER BY tick)
)
SELECT topic, to_timestamp(tick + 5) AS tick_end, n_messages, total_messages, total_messages / elapsed AS mean_rate,
    total_messages // elapsed AS rows_per_sec
FROM totals
"""


def ingest_duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly ingestion counts of received, retained, duplicate and unparseable events.

    A payload counts as retained in the hour of its first arrival. Parse error counts include duplicates.
    """
    payloads = read_topic_messages(spark, data_dir, API_TOPIC).dropna(subset="message")
    return audits.duplicate_audit(messages.extract_event_types(payloads))


INGEST_DUPLICATE_AUDIT_SQL = f"""WITH {API_EVENTS_SQL},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY message ORDER BY arrived_at, partition_id, log_offset) AS delivery
    FROM api WHERE message IS NOT NULL
)
SELECT to_timestamp({slot_sql("arrived_at", 3600)}) AS hour_start, count(*) AS seen,
    count(*) FILTER (delivery = 1) AS kept, count(*) FILTER (delivery > 1) AS duplicates,
    count(*) FILTER (own_type IS NULL) AS parse_errors
FROM numbered GROUP BY ALL
"""


def dedup_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the four candidate deduplication keys by rows retained and distinct payloads lost.

    The keys are ``payload``, ``user``, ``time_type`` and ``session_event``. Run this before choosing one for ingestion.
    """
    candidate_keys = {
        "user": ["user_id"],
        "time_type": ["event_time", "event_type"],
        "session_event": ["app_session_id", "event_id"],
    }
    return audits.key_audit(_read_distinct_api_events(spark, data_dir), candidate_keys)


DEDUP_KEY_AUDIT_SQL = f"""WITH {API_EVENTS_SQL},
totals AS (
    SELECT count(*) AS seen, count(DISTINCT message) AS n_texts, count(DISTINCT user_id) AS n_users,
        count(DISTINCT (event_time, event_type)) AS n_times, count(DISTINCT (app_session_id, event_id)) AS n_numbers
    FROM api WHERE message IS NOT NULL
),
per_key AS (
    SELECT *, unnest(['payload', 'user', 'time_type', 'session_event']) AS key_name,
        unnest([n_texts, n_users, n_times, n_numbers]) AS kept
    FROM totals
)
SELECT key_name, seen, kept, seen - kept AS duplicates, n_texts - kept AS lost_payloads FROM per_key
"""


def resent_payload_counts(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Count deliveries per payload in the log stream and list the payloads delivered more than once.

    Payloads are compared as strings within a topic, with no time limit. Each row has the first and last arrival times.
    """
    payloads = messages.decode_messages(
        read_stream(spark, data_dir, "message_log").dropna(subset="payload")
    )
    return ResendCounts(spark, folder).run(payloads).resent.read()


RESENT_PAYLOAD_COUNTS_SQL = f"""WITH {MESSAGES_SQL}
SELECT topic, message, count(*) AS n_deliveries, min(arrived_at) AS first_at, max(arrived_at) AS last_at
FROM messages WHERE message IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""


def event_lateness_report(
    spark: SparkSession, data_dir: str, *, late_after: int = 300
) -> DataFrame:
    """Measure the delay from event time to arrival time per event type, to size windows and watermarks.

    Delays are in whole seconds, and the 99th percentile is exact. Events with a null event time are excluded.
    """
    return audits.lateness(
        _read_api_events(spark, data_dir),
        ["event_type"],
        "event_time",
        "arrived_at",
        late_after,
    )


EVENT_LATENESS_REPORT_SQL = f"""WITH {API_EVENTS_SQL},
delays AS (
    SELECT event_type, {slot_sql("arrived_at", 1)} - epoch_second AS delay FROM api WHERE event_time IS NOT NULL
)
SELECT event_type, count(*) AS n_messages, count(*) FILTER (delay < 0) AS n_early,
    count(*) FILTER (delay > 300) AS n_late, list_sort(list(delay))[(count(*) * 99 + 99) // 100] AS p99_delay,
    max(delay) AS max_delay
FROM delays GROUP BY ALL
"""


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deduplicated events, distinct users and distinct sessions by event date and event type."""
    events = _read_distinct_api_events(spark, data_dir).dropna(subset="event_time")
    return events.groupBy(utc_date("event_time").alias("event_day"), "event_type").agg(
        count("*").alias("n_events"),
        count_distinct("user_id").alias("n_users"),
        count_distinct("app_session_id").alias("n_sessions"),
    )


DAILY_ACTIVE_USERS_SQL = f"""WITH {API_EVENTS_SQL}
SELECT make_timestamp(epoch_us(event_time))::DATE AS event_day, event_type, count(DISTINCT message) AS n_events,
    count(DISTINCT user_id) AS n_users, count(DISTINCT app_session_id) AS n_sessions
FROM api WHERE event_time IS NOT NULL GROUP BY ALL
"""


def top_users_per_event_type(
    spark: SparkSession, data_dir: str, *, top: int = 10
) -> DataFrame:
    """Rank the top ten users of each event type by deduplicated event count.

    Ties are broken by ascending user id. Events without a type or a user are excluded.
    """
    events = _read_distinct_api_events(spark, data_dir).dropna(subset="event_type")
    counts = count_by_key(
        events.filter(col("user_id") != messages.UNKNOWN_ID),
        ["event_type", "user_id"],
        "n_events",
    )
    return top_n(counts, top, "n_events", "user_id", per=["event_type"])


TOP_USERS_PER_EVENT_TYPE_SQL = f"""WITH {API_EVENTS_SQL},
counts AS (
    SELECT event_type, user_id, count(DISTINCT message) AS n_events
    FROM api WHERE event_type IS NOT NULL AND user_id <> -1 GROUP BY ALL
)
SELECT event_type, (row_number() OVER (PARTITION BY event_type ORDER BY n_events DESC, user_id))::INT AS place,
    user_id, n_events
FROM counts QUALIFY place <= 10
"""
