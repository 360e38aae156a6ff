"""Log consumer jobs: batch replay, offset recovery, lag reporting, coverage audits and backfills."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit

from millrace.arguments import parse_instant
from millrace.operators import offsets
from millrace.operators.counts import count_by_key
from millrace.operators.messages import decode_messages, valid_page_views
from millrace.plans.inputs import (
    API_TOPIC,
    PAGE_TOPIC,
    filter_by_topic,
    read_topic_messages,
)
from millrace.plans.sql import (
    API_EVENTS_SQL,
    FINAL_RANGES_SQL,
    IN_RANGE_SQL,
    MESSAGES_SQL,
    PAGE_VIEWS_SQL,
)
from millrace.scratch import materialize, create_scratch_folder
from millrace.sinks.exports import DatedArchive
from millrace.sinks.table import Table
from millrace.sources.datasets import dataset_path, read_table
from millrace.sources.logs import LOG_COLUMNS, Subscription
from millrace.streaming.catch_up import (
    IncrementalExtract,
    TimedSubscribers,
    backfill_events,
)

_POSITIONS_SQL = """
positions AS (
    SELECT consumer, topic, partition_id, next_offset AS saved FROM batch_ranges
    QUALIFY row_number() OVER (PARTITION BY consumer, topic, partition_id ORDER BY txid DESC, attempt DESC) = 1
),
bounds AS (
    SELECT topic, partition_id, min(log_offset) AS earliest, max(log_offset) + 1 AS log_end
    FROM message_log GROUP BY ALL
)"""

_ALL_RANGES_SQL = (
    "all_ranges AS (FROM batch_ranges UNION ALL BY NAME FROM failover_ranges)"
)


def _read_log_and_ranges(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "message_log"), read_table(
        spark, data_dir, "batch_ranges"
    )


def _read_all_batch_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the consumed offset ranges from both the stable cluster and the failover-prone cluster."""
    return read_table(spark, data_dir, "batch_ranges").unionByName(
        read_table(spark, data_dir, "failover_ranges")
    )


def replay_batch_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the exact offset ranges of every recorded batch attempt, including failed attempts.

    A message appears once for every attempt that covers it. Empty ranges and ranges outside the log produce no rows.
    """
    log, ranges = _read_log_and_ranges(spark, data_dir)
    attempt_keys = ["consumer", "txid", "attempt", *offsets.PARTITION_KEYS]
    replayed = offsets.replay_ranges(
        log, ranges.select(*attempt_keys, "start_offset", "next_offset").distinct()
    )
    return decode_messages(replayed).select(*attempt_keys, "log_offset", "message")


REPLAY_BATCH_RANGES_SQL = f"""WITH {MESSAGES_SQL}
SELECT DISTINCT consumer, txid, attempt, m.topic, m.partition_id, log_offset, message
FROM messages m JOIN batch_ranges r ON {IN_RANGE_SQL}
"""


def page_views_per_user_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page views per visitor in each recorded batch; counts are not cumulative.

    Only the latest attempt of each batch is used. Visitors without a valid user id are grouped as ``anonymous``.
    """
    ranges = offsets.latest_attempt_ranges(
        filter_by_topic(read_table(spark, data_dir, "batch_ranges"), PAGE_TOPIC)
    )
    views = valid_page_views(
        offsets.replay_ranges(read_topic_messages(spark, data_dir, PAGE_TOPIC), ranges)
    )
    return count_by_key(views, ["consumer", "txid", "visitor"], "n_views")


PAGE_VIEWS_PER_USER_BATCH_SQL = f"""WITH {PAGE_VIEWS_SQL}, {FINAL_RANGES_SQL}
SELECT consumer, txid, visitor, count(*) AS n_views FROM views m JOIN final_ranges r ON {IN_RANGE_SQL} GROUP BY ALL
"""


def resume_unread_messages(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Extract each consumer's unread messages starting at its committed offsets, then commit the new offsets.

    Out-of-range offsets reset to the earliest offset, and partitions without a committed offset are skipped. Later
    runs with the same ``folder`` resume from the stored offsets and return only new messages.
    """
    log, ranges = _read_log_and_ranges(spark, data_dir)
    extract = IncrementalExtract(
        spark, folder or create_scratch_folder(spark, "unread")
    )
    return extract.run(log, offsets.committed_offsets(ranges))


RESUME_UNREAD_MESSAGES_SQL = f"""WITH {MESSAGES_SQL}, {_POSITIONS_SQL}
SELECT consumer, topic, partition_id, log_offset, message
FROM positions JOIN bounds USING (topic, partition_id) JOIN messages USING (topic, partition_id)
WHERE log_offset >= if(saved BETWEEN earliest AND log_end, saved, earliest)
"""


def restart_positions(
    spark: SparkSession,
    data_dir: str,
    *,
    max_behind: int | None = 100_000,
    from_start: bool = False,
) -> DataFrame:
    """Resolve each consumer's restart offset and reason per partition, skipping backlogs of over 100,000 offsets.

    See ``offsets.restart_positions`` for the rules. ``n_pending`` counts the messages left to consume.
    """
    log, ranges = _read_log_and_ranges(spark, data_dir)
    start_offsets = offsets.restart_positions(
        log, offsets.committed_offsets(ranges), max_behind, from_start
    )
    return offsets.with_pending_counts(log, start_offsets).drop("end_offset")


RESTART_POSITIONS_SQL = f"""WITH {_POSITIONS_SQL},
starts AS (
    SELECT consumer, topic, partition_id,
        CASE WHEN saved IS NULL THEN 'no_position' WHEN log_end - saved > 100000 THEN 'too_far_behind'
            WHEN saved < earliest OR saved > log_end THEN 'out_of_range' ELSE 'saved' END AS reason,
        CASE reason WHEN 'saved' THEN saved WHEN 'out_of_range' THEN earliest ELSE log_end END AS start_offset
    FROM (SELECT DISTINCT consumer, topic FROM batch_ranges) JOIN bounds USING (topic)
    LEFT JOIN positions USING (consumer, topic, partition_id)
)
SELECT s.*, count(*) FILTER (log_offset >= start_offset) AS n_pending
FROM starts s JOIN message_log USING (topic, partition_id) GROUP BY ALL
"""


def subscribe_from_time(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    topics: Sequence[str] = (),
    start_time: str = "2024-03-01T00:00:00Z",
    use_saved: bool = True,
    fall_back: bool = True,
) -> DataFrame:
    """Stream each consumer's topics from its committed offsets, or from a start time if they are missing or expired.

    Each offset reset is logged with the committed and new offsets; if ``fall_back`` is false, the job fails instead.
    Later runs with the same ``folder`` resume from the last processed offsets.
    """
    committed_offsets = offsets.committed_offsets(
        read_table(spark, data_dir, "batch_ranges")
    )
    job = TimedSubscribers(
        spark, folder, parse_instant(start_time=start_time), fall_back
    )
    subscription = Subscription(dataset_path(data_dir, "message_log"), topics)
    return job.follow(
        subscription, committed_offsets, committed_offsets if use_saved else None
    ).messages.read()


SUBSCRIBE_FROM_TIME_SQL = f"""WITH {MESSAGES_SQL}, {_POSITIONS_SQL},
at_time AS (
    SELECT topic, partition_id, min(log_offset) AS time_offset
    FROM message_log WHERE epoch_us(arrived_at) >= epoch_us(TIMESTAMP '2024-03-01') GROUP BY ALL
),
starts AS (
    SELECT consumer, topic, partition_id,
        CASE WHEN saved IS NULL THEN 'no_position' WHEN saved BETWEEN earliest AND log_end THEN 'saved'
            ELSE 'out_of_range' END AS reason,
        if(reason = 'saved', saved, coalesce(time_offset, log_end)) AS start_offset
    FROM (SELECT DISTINCT consumer, topic FROM batch_ranges) JOIN bounds USING (topic)
    LEFT JOIN at_time USING (topic, partition_id) LEFT JOIN positions USING (consumer, topic, partition_id)
)
SELECT consumer, topic, partition_id, log_offset, reason, message
FROM starts JOIN messages USING (topic, partition_id) WHERE log_offset >= start_offset
"""


def archive_log_by_day(
    spark: SparkSession,
    data_dir: str,
    *,
    log: str | None = None,
    folder: str | None = None,
    days: Sequence[str] = (),
) -> DataFrame:
    """Replay the offset ranges of selected or all days into a date-partitioned archive and report daily statistics.

    ``days`` are ISO dates; days already in ``folder`` are overwritten. See ``offsets.day_ranges`` for how day
    boundaries are defined. Message counts and byte sizes are computed by reading the archive back.
    """
    source = Subscription(log or dataset_path(data_dir, "message_log"))
    day_filter = (
        col("log_day").isin([date.fromisoformat(day) for day in days])
        if days
        else lit(True)
    )
    ranges = materialize(
        offsets.day_ranges(source.read(spark)).filter(day_filter), "day-ranges"
    )
    archive = DatedArchive(spark, folder or create_scratch_folder(spark, "archive"))
    archive.replace_days(source.replay(ranges).select(*LOG_COLUMNS, "log_day"))

    keys = [*offsets.PARTITION_KEYS, "log_day"]
    size_cols = {"key_bytes": "msg_key", "payload_bytes": "payload"}
    aggs = (
        coalesce(F.sum(length(column)), lit(0)).alias(name)
        for name, column in size_cols.items()
    )
    return ranges.join(
        archive.read()
        .filter(day_filter)
        .groupBy(keys)
        .agg(count("*").alias("n_messages"), *aggs),
        keys,
    )


ARCHIVE_LOG_BY_DAY_SQL = """
WITH dated AS (
    SELECT *, max(make_timestamp(epoch_us(arrived_at))::DATE) OVER in_order AS log_day,
        lead(log_offset, 1, log_offset + 1) OVER in_order AS following_offset
    FROM message_log WINDOW in_order AS (PARTITION BY topic, partition_id ORDER BY log_offset)
)
SELECT topic, partition_id, log_day, min(log_offset) AS start_offset, max(following_offset) AS next_offset,
    count(*) AS n_messages, coalesce(sum(octet_length(msg_key)), 0)::BIGINT AS key_bytes,
    coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes
FROM dated GROUP BY ALL
"""


def consumer_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each consumer's lag per partition and per topic.

    Lag is measured in offsets and is negative if the committed offset is past the log end. Topic totals have a null
    partition.
    """
    log, ranges = _read_log_and_ranges(spark, data_dir)
    return offsets.consumer_lag(log, offsets.committed_offsets(ranges))


CONSUMER_LAG_REPORT_SQL = f"""WITH {_POSITIONS_SQL}
SELECT consumer, topic, partition_id, sum(earliest)::BIGINT AS earliest_offset, sum(log_end)::BIGINT AS end_offset,
    sum(saved)::BIGINT AS consumed_offset, sum(log_end - saved)::BIGINT AS lag_offsets
FROM positions JOIN bounds USING (topic, partition_id)
GROUP BY GROUPING SETS ((consumer, topic, partition_id), (consumer, topic))
"""


def consumer_lag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each consumer's lag at the time each batch was committed.

    Lag is measured against each partition's end offset as of the commit. Each batch reports its total and maximum lag.
    """
    return offsets.lag_history(*_read_log_and_ranges(spark, data_dir))


CONSUMER_LAG_HISTORY_SQL = f"""WITH {FINAL_RANGES_SQL},
ends AS (
    SELECT DISTINCT topic, partition_id, arrived_at,
        max(log_offset) OVER (PARTITION BY topic, partition_id ORDER BY arrived_at) + 1 AS log_end
    FROM message_log
)
SELECT consumer, r.topic, txid, count(*) AS n_partitions, sum(log_end - next_offset)::BIGINT AS total_lag,
    max(log_end - next_offset) AS max_lag
FROM final_ranges r
ASOF JOIN ends e ON r.topic = e.topic AND r.partition_id = e.partition_id AND r.saved_at >= e.arrived_at
GROUP BY ALL
"""


def retried_batch_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether retries replay the same messages; if not, a consumer's counters must support corrections.

    For each retried batch, counts the messages that the last attempt kept, dropped and added relative to the first.
    Includes consumers from both ``batch_ranges`` and ``failover_ranges``.
    """
    return offsets.retry_drift(
        read_table(spark, data_dir, "message_log"),
        _read_all_batch_ranges(spark, data_dir),
    )


RETRIED_BATCH_DRIFT_SQL = f"""WITH {_ALL_RANGES_SQL},
attempts AS (
    SELECT *, attempt = min(attempt) OVER same_batch AS is_first, attempt = max(attempt) OVER same_batch AS is_last
    FROM all_ranges WINDOW same_batch AS (PARTITION BY consumer, topic, txid)
),
covered AS (
    SELECT consumer, m.topic, txid, m.partition_id, log_offset, max(is_first) AS at_first, max(is_last) AS at_last
    FROM message_log m JOIN attempts r ON {IN_RANGE_SQL} WHERE is_first <> is_last GROUP BY ALL
)
SELECT consumer, topic, txid, count(*) FILTER (at_first AND at_last) AS n_kept,
    count(*) FILTER (NOT at_last) AS n_dropped, count(*) FILTER (NOT at_first) AS n_added
FROM covered GROUP BY ALL
"""


def offset_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each consumer read every message exactly once, counting skipped and reprocessed messages.

    Considers only the latest attempt of each batch, and only messages below the consumer's highest offset in each
    partition.
    """
    return offsets.coverage_audit(*_read_log_and_ranges(spark, data_dir))


_TIMES_READ_SQL = f"""{FINAL_RANGES_SQL},
readers AS (SELECT consumer, topic, partition_id, max(next_offset) AS high_offset FROM final_ranges GROUP BY ALL),
readings AS (
    SELECT consumer, m.topic, m.partition_id, log_offset, count(*) AS n
    FROM message_log m JOIN final_ranges r ON {IN_RANGE_SQL} GROUP BY ALL
),
passed AS (
    SELECT consumer, topic, partition_id, log_offset, coalesce(n, 0) AS times_read
    FROM readers JOIN message_log USING (topic, partition_id)
    LEFT JOIN readings USING (consumer, topic, partition_id, log_offset)
    WHERE log_offset < high_offset
)"""

OFFSET_COVERAGE_AUDIT_SQL = f"""WITH {_TIMES_READ_SQL}
SELECT consumer, topic, partition_id, high_offset, count(*) FILTER (times_read = 0) AS n_missed,
    count(*) FILTER (times_read = 1) AS n_once, count(*) FILTER (times_read > 1) AS n_reread
FROM readers LEFT JOIN passed USING (consumer, topic, partition_id) GROUP BY ALL
"""


def backfill_missed_events(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Backfill a table with the events that a consumer skipped and never received through a redelivery.

    Later runs with the same ``folder`` append only newly missed events.
    """
    backfill_table = Table(spark, folder or create_scratch_folder(spark, "recovered"))
    ranges = filter_by_topic(read_table(spark, data_dir, "batch_ranges"), API_TOPIC)
    backfill_events(
        read_topic_messages(spark, data_dir, API_TOPIC), ranges, backfill_table
    )
    return backfill_table.read()


BACKFILL_MISSED_EVENTS_SQL = f"""WITH {API_EVENTS_SQL}, {_TIMES_READ_SQL}
SELECT consumer, message AS event_object, own_type AS event_type
FROM passed JOIN api USING (topic, partition_id, log_offset)
WHERE message IS NOT NULL GROUP BY ALL HAVING max(times_read) = 0
"""


def consumer_handovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the batches where a partition's deployment or broker changed, and how consumption resumed.

    These transitions are where consumers lose or reprocess messages. ``jump`` is the offset delta from the end of the
    previous batch; ``outcome`` is ``resumed`` if it is 0, otherwise ``skipped`` or ``rewound``. Includes consumers from
    both ``batch_ranges`` and ``failover_ranges``.
    """
    return offsets.find_deployment_or_broker_changes(
        _read_all_batch_ranges(spark, data_dir)
    )


CONSUMER_HANDOVERS_SQL = f"""WITH {_ALL_RANGES_SQL},
final_ranges AS (
    FROM all_ranges
    QUALIFY row_number() OVER (PARTITION BY consumer, topic, partition_id, txid ORDER BY attempt DESC) = 1
)
SELECT consumer, topic, partition_id, txid,
    deployment IS DISTINCT FROM lag(deployment) OVER in_order AS new_deployment,
    broker IS DISTINCT FROM lag(broker) OVER in_order AS new_broker,
    start_offset - lag(next_offset) OVER in_order AS jump,
    CASE sign(jump) WHEN 0 THEN 'resumed' WHEN 1 THEN 'skipped' ELSE 'rewound' END AS outcome
FROM final_ranges WINDOW in_order AS (PARTITION BY consumer, topic, partition_id ORDER BY txid)
QUALIFY jump IS NOT NULL AND (new_deployment OR new_broker)
"""


def log_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the offset gaps within each partition, which cannot be recovered by replay.

    Like a batch range, a gap runs from ``start_offset`` (inclusive) to ``next_offset`` (exclusive).
    """
    return offsets.log_gaps(read_table(spark, data_dir, "message_log"))


LOG_OFFSET_GAPS_SQL = """
SELECT topic, partition_id, lag(log_offset) OVER in_order + 1 AS start_offset, log_offset AS next_offset
FROM message_log WINDOW in_order AS (PARTITION BY topic, partition_id ORDER BY log_offset)
QUALIFY start_offset < next_offset
"""
