"""Consumer offset tracking for a partitioned log: replay, restart, lag and coverage.

``log`` has one row per ``(topic, partition_id, log_offset)``. ``ranges`` records, per ``consumer``, partition, batch
(``txid``) and ``attempt``, the offsets read from ``start_offset`` (inclusive) to ``next_offset`` (exclusive).
"""

import math
from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    max_by,
    octet_length,
    sequence,
    struct,
    try_subtract,
    try_sum,
    unix_micros,
    when,
)

from millrace.functions.times import MICROS_PER_SECOND, floor_div, utc_date
from millrace.operators.dedup import latest_per_key
from millrace.operators.ordered import (
    aggregate_as_of,
    fixed_blocks,
    aggregate_preceding,
)
from millrace.scratch import materialize
from millrace.session import get_shuffle_partitions

PARTITION_KEYS = ["topic", "partition_id"]
READER_KEYS = ["consumer", *PARTITION_KEYS]

# Bucket widths in offsets: bins are the range join key, segments track the log's min and max offsets, and blocks are
# the unit that one task scans in order.
_OFFSETS_PER_BIN = 1 << 8
_OFFSETS_PER_SEGMENT = 1 << 22
_OFFSETS_PER_BLOCK = 1 << 18
_MIN_OFFSET = -(1 << 63)

# Maximum number of per-partition or per-topic offset predicates to push down to a scan.
_MAX_PUSHDOWN_BOUNDS = 64

# Target size of a task that groups by message text, and the per-row overhead on top of the text.
_TEXT_BYTES_PER_TASK = 48 << 20
_BYTES_PER_ROW = 100


def log_bounds(log: DataFrame) -> DataFrame:
    """Return each partition's ``earliest_offset`` and exclusive ``end_offset``."""
    return log.groupBy(PARTITION_KEYS).agg(
        F.min("log_offset").alias("earliest_offset"),
        (F.max("log_offset") + 1).alias("end_offset"),
    )


def offsets_at_time(log: DataFrame, timestamp: datetime | None) -> DataFrame:
    """Return ``log_bounds`` plus ``time_offset``: the lowest offset arriving at or after ``timestamp``, or the end."""
    end = F.max("log_offset") + 1
    first_matching_offset = F.min(
        when(col("arrived_at") >= lit(timestamp).cast("timestamp"), col("log_offset"))
    )
    return log.groupBy(PARTITION_KEYS).agg(
        F.min("log_offset").alias("earliest_offset"),
        end.alias("end_offset"),
        coalesce(first_matching_offset, end).alias("time_offset"),
    )


def day_ranges(log: DataFrame) -> DataFrame:
    """Split each partition into contiguous, non-overlapping offset ranges, one per non-empty UTC ``log_day``.

    A day starts at the lowest offset that arrived on or after it, since arrival times may be out of offset order.
    """
    days = log.groupBy(*PARTITION_KEYS, utc_date("arrived_at").alias("log_day"))
    days = days.agg(
        F.min("log_offset").alias("start_offset"), F.max("log_offset").alias("last")
    )
    later_days = (
        Window.partitionBy(PARTITION_KEYS)
        .orderBy(desc("log_day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    end = F.max("last").over(Window.partitionBy(PARTITION_KEYS)) + 1
    next_offset = coalesce(F.min("start_offset").over(later_days), end)
    return (
        days.withColumn("next_offset", next_offset)
        .filter("start_offset < next_offset")
        .drop("last")
    )


def covering_ranges(
    ranges: DataFrame, per: Sequence[str] = tuple(PARTITION_KEYS)
) -> DataFrame:
    """Return the smallest range that covers all non-empty ranges in each ``per`` group."""
    bounds = F.min("start_offset").alias("start_offset"), F.max("next_offset").alias(
        "next_offset"
    )
    return ranges.filter("start_offset < next_offset").groupBy(*per).agg(*bounds)


def prune_log_to_ranges(log: DataFrame, ranges: DataFrame) -> DataFrame:
    """Filter the log on the literal bounds of ``ranges``, so predicate pushdown can skip files and row groups.

    Bounds are per partition if there are few enough, otherwise per topic, otherwise global. With no ranges, nothing
    is scanned.
    """
    for group_keys in (PARTITION_KEYS, ["topic"], []):
        spans = covering_ranges(ranges, group_keys).take(_MAX_PUSHDOWN_BOUNDS + 1)
        if len(spans) <= _MAX_PUSHDOWN_BOUNDS:
            break
    predicate = lit(False)
    for span in spans:
        in_span = col("log_offset").between(span.start_offset, span.next_offset - 1)
        predicate |= reduce(
            and_, (col(name) == span[name] for name in group_keys), in_span
        )
    return log.filter(predicate)


def log_gaps(log: DataFrame) -> DataFrame:
    """Return the ranges of missing offsets between each partition's first and last message."""
    block = fixed_blocks("log_offset", _OFFSETS_PER_BLOCK)
    with_previous = aggregate_preceding(
        log, PARTITION_KEYS, ["log_offset"], block, previous=(F.max, "log_offset")
    )
    start = col("previous") + 1
    end = col("log_offset")
    return with_previous.filter(start < end).select(
        *PARTITION_KEYS, start.alias("start_offset"), end.alias("next_offset")
    )


def latest_attempt_ranges(ranges: DataFrame) -> DataFrame:
    """Keep the latest attempt of each batch per consumer and partition."""
    return latest_per_key(ranges, [*READER_KEYS, "txid"], ["attempt"])


def committed_offsets(ranges: DataFrame) -> DataFrame:
    """Return each consumer's ``position`` per partition: the end offset of its latest batch, even after a rewind."""
    return ranges.groupBy(READER_KEYS).agg(
        max_by("next_offset", struct("txid", "attempt")).alias("position")
    )


def replay_ranges(
    log: DataFrame, ranges: DataFrame, n_tasks: int | None = None
) -> DataFrame:
    """Join every row of ``ranges`` with the messages that it covers.

    A log has few partitions, so joining on the partition alone would compare all its messages with all its ranges in
    one task. This uses a binned range join instead, which does not replicate messages across bins. Ranges are exploded
    only over segments that contain messages, so gaps and out-of-range positions add no cost.

    If set, ``n_tasks`` repartitions the log by bin. Use ``estimate_replay_tasks`` to choose it if the result will be
    grouped by message text.
    """
    ranges = materialize(ranges, "ranges")
    log = prune_log_to_ranges(log, ranges)
    bounds = F.min("log_offset").alias("_low"), F.max("log_offset").alias("_high")
    segments = log.groupBy(
        *PARTITION_KEYS, floor_div("log_offset", _OFFSETS_PER_SEGMENT).alias("_segment")
    ).agg(*bounds)
    segments = materialize(segments, "log-segments")
    partitions = segments.groupBy(PARTITION_KEYS).agg(
        F.min("_low").alias("_low"), F.max("_high").alias("_high")
    )
    by_segment = _explode_ranges(
        ranges.join(partitions, PARTITION_KEYS), _OFFSETS_PER_SEGMENT, "_segment"
    )
    # One range may span most of the log, so repartition its segments before each explodes into thousands of bins.
    by_segment = by_segment.repartition(
        get_shuffle_partitions(log.sparkSession),
        *PARTITION_KEYS,
        "_segment",
        "start_offset",
    )
    by_bin = _explode_ranges(
        by_segment.join(segments, [*PARTITION_KEYS, "_segment"]),
        _OFFSETS_PER_BIN,
        "_bin",
    )
    # Materializing gives Spark an accurate size, so it can broadcast a small range table and avoid shuffling the log.
    by_bin = materialize(by_bin.drop("_segment"), "binned-ranges")
    if n_tasks is not None:
        log = log.repartition(n_tasks, *PARTITION_KEYS, _bin())
    return (
        log.withColumn("_bin", _bin())
        .join(by_bin, [*PARTITION_KEYS, "_bin"])
        .filter(_offset_in_range())
        .drop("_bin")
    )


def estimate_replay_tasks(messages: DataFrame, ranges: DataFrame) -> int:
    """Estimate the number of fixed-size tasks needed for the message text in ``ranges``, counted once per consumer.

    Spark would size tasks by the log's compressed bytes, which reflect neither the uncompressed text length nor the
    fan-out to consumers.
    """
    bounds = F.min("log_offset").alias("_low"), F.max("log_offset").alias("_high")
    sizes = count("*").alias("_rows"), (
        avg(octet_length("message")) + _BYTES_PER_ROW
    ).alias("_row_bytes")
    partitions = materialize(
        prune_log_to_ranges(messages, ranges)
        .groupBy(PARTITION_KEYS)
        .agg(*bounds, *sizes),
        "text-sizes",
    )
    start = greatest("start_offset", "_low")
    end = least("next_offset", col("_high") + 1)
    readers = (
        ranges.join(partitions, PARTITION_KEYS)
        .filter(start < end)
        .groupBy(*READER_KEYS, "_rows", "_row_bytes")
    )
    readers = readers.agg(try_sum(try_subtract(end, start)).alias("_offsets"))
    n_bytes = (
        readers.agg(F.sum(least("_offsets", "_rows") * col("_row_bytes"))).first()[0]
        or 0
    )
    return max(
        math.ceil(n_bytes / _TEXT_BYTES_PER_TASK),
        messages.sparkSession.sparkContext.defaultParallelism,
    )


def distinct_within_bins(replayed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate ``columns`` within each offset bin, so a frequently resent message does not skew a later shuffle.

    After ``replay_ranges`` with ``n_tasks``, the data is already partitioned by bin and this needs no shuffle.
    """
    return (
        replayed.select(*PARTITION_KEYS, _bin().alias("_bin"), *columns)
        .distinct()
        .select(*columns)
    )


def restart_positions(
    log: DataFrame,
    positions: DataFrame,
    max_behind: int | None = None,
    from_start: bool = False,
) -> DataFrame:
    """Resolve each consumer's ``start_offset`` and its ``reason`` for every partition of the consumer's topics.

    Without a position (``no_position``), or more than ``max_behind`` offsets behind (``too_far_behind``), a consumer
    starts at the end. A position outside the log (``out_of_range``) falls back to the earliest offset; any other is
    ``saved``. ``from_start`` resets a new deployment to the earliest offsets, ignoring saved positions (``forced``).
    """
    position = col("position")
    earliest = col("earliest_offset")
    end = col("end_offset")
    reason = (
        when(lit(from_start), "forced")
        .when(position.isNull(), "no_position")
        .when(position < end - lit(max_behind), "too_far_behind")
        .when(~position.between(earliest, end), "out_of_range")
        .otherwise("saved")
    )
    start = (
        when(reason == "saved", position)
        .when(reason.isin("forced", "out_of_range"), earliest)
        .otherwise(end)
    )
    subscribed = (
        positions.select("consumer", "topic").distinct().join(log_bounds(log), "topic")
    )
    return subscribed.join(positions, READER_KEYS, "left").select(
        *READER_KEYS, reason.alias("reason"), start.alias("start_offset"), "end_offset"
    )


def resolve_offsets_with_time_fallback(
    log: DataFrame, subscribers: DataFrame, positions: DataFrame, timestamp: datetime
) -> DataFrame:
    """Resolve the ``start_offset`` and its ``reason`` for each ``(consumer, topic)`` in every partition.

    A ``position`` within the log, including its end offset, is ``saved``. Otherwise (``out_of_range`` or
    ``no_position``), fall back to the partition's offset at ``timestamp``.
    """
    position = col("position")
    is_in_range = position.between(col("earliest_offset"), col("end_offset"))
    reason = (
        when(is_in_range, "saved")
        .when(position.isNull(), "no_position")
        .otherwise("out_of_range")
    )
    start = when(is_in_range, position).otherwise(col("time_offset"))
    readers = subscribers.join(offsets_at_time(log, timestamp), "topic").join(
        positions, READER_KEYS, "left"
    )
    return readers.select(
        *READER_KEYS, "position", reason.alias("reason"), start.alias("start_offset")
    )


def unread_messages(log: DataFrame, start_offsets: DataFrame) -> DataFrame:
    """Return each ``consumer``'s messages between the start and end offsets from ``restart_positions``.

    Pass ``start_offsets`` as a materialized table: it has one row per consumer and partition, and once Spark knows it
    is small, the log is filtered without a shuffle.
    """
    backlog = start_offsets.select(
        *READER_KEYS, "start_offset", col("end_offset").alias("next_offset")
    )
    return (
        prune_log_to_ranges(log, backlog)
        .join(backlog, PARTITION_KEYS)
        .filter(_offset_in_range())
        .select("consumer", *log.columns)
    )


def with_pending_counts(log: DataFrame, start_offsets: DataFrame) -> DataFrame:
    """Add ``n_pending``, the number of unread messages (not offsets), to the output of ``restart_positions``."""
    start_offsets = materialize(start_offsets, "starts")
    pending = (
        unread_messages(log, start_offsets)
        .groupBy(READER_KEYS)
        .agg(count("*").alias("n_pending"))
    )
    return start_offsets.join(pending, READER_KEYS, "left").fillna(0, "n_pending")


def consumer_lag(log: DataFrame, positions: DataFrame) -> DataFrame:
    """Report each position's lag behind the log end offset, plus a total (null partition) per consumer and topic."""
    lags = positions.join(log_bounds(log), PARTITION_KEYS).withColumns(
        {
            "consumed_offset": col("position"),
            "lag_offsets": col("end_offset") - col("position"),
        }
    )
    measures = ["earliest_offset", "end_offset", "consumed_offset", "lag_offsets"]
    with_totals = lags.groupingSets([READER_KEYS, ["consumer", "topic"]], *READER_KEYS)
    return with_totals.agg(*(F.sum(name).alias(name) for name in measures))


def lag_history(log: DataFrame, ranges: DataFrame) -> DataFrame:
    """Report each batch's lag behind the log end offset as of its commit time. The log is scanned once."""
    commits = latest_attempt_ranges(ranges).select(
        *READER_KEYS, "txid", "next_offset", unix_micros("saved_at").alias("at")
    )
    commits = materialize(commits, "saves")
    arrivals = materialize(_max_offsets_between_commits(log, commits), "arrivals")
    log_ends = aggregate_as_of(
        commits, arrivals, PARTITION_KEYS, "at", last_offset=(F.max, "log_offset")
    ).dropna(subset="last_offset")
    lag = col("last_offset") + 1 - col("next_offset")
    return log_ends.groupBy("consumer", "topic", "txid").agg(
        count("*").alias("n_partitions"),
        F.sum(lag).alias("total_lag"),
        F.max(lag).alias("max_lag"),
    )


def retry_drift(log: DataFrame, ranges: DataFrame) -> DataFrame:
    """Count the messages kept, dropped and added between the first and last attempt of each retried batch.

    An attempt with no range for a partition is treated as empty there. A batch is reported only if at least one of the
    two attempts contains a message.
    """
    attempt = col("attempt")
    batch_window = Window.partitionBy("consumer", "topic", "txid")
    bounds = struct("start_offset", "next_offset")
    retried = (
        ranges.withColumn("is_first", attempt == F.min(attempt).over(batch_window))
        .withColumn("is_last", attempt == F.max(attempt).over(batch_window))
        .filter(col("is_first") != col("is_last"))
        .groupBy(*READER_KEYS, "txid")
        .agg(
            *(
                F.max(when(col(f"is_{name}"), bounds)).alias(name)
                for name in ("first", "last")
            )
        )
        .withColumn("start_offset", least("first.start_offset", "last.start_offset"))
        .withColumn("next_offset", greatest("first.next_offset", "last.next_offset"))
    )
    in_first = _offset_in_range("first.").eqNullSafe(True)
    in_last = _offset_in_range("last.").eqNullSafe(True)
    return (
        replay_ranges(log, retried)
        .filter(in_first | in_last)
        .groupBy("consumer", "topic", "txid")
        .agg(
            count_if(in_first & in_last).alias("n_kept"),
            count_if(~in_last).alias("n_dropped"),
            count_if(~in_first).alias("n_added"),
        )
    )


def find_deployment_or_broker_changes(ranges: DataFrame) -> DataFrame:
    """Find latest-attempt ranges whose ``deployment`` or ``broker`` differs from the reader's previous batch.

    Each reader's window holds one row per batch, regardless of how many messages its partition contains.
    """
    reader_window = Window.partitionBy(READER_KEYS).orderBy("txid")
    changes = {
        f"new_{name}": ~col(name).eqNullSafe(F.lag(name).over(reader_window))
        for name in ("deployment", "broker")
    }
    compared = latest_attempt_ranges(ranges).withColumns(
        {
            **changes,
            "jump": col("start_offset") - F.lag("next_offset").over(reader_window),
        }
    )
    offset_delta = col("jump")
    outcome = (
        when(offset_delta == 0, "resumed")
        .when(offset_delta > 0, "skipped")
        .otherwise("rewound")
    )
    changed_ranges = compared.filter(
        offset_delta.isNotNull() & (col("new_deployment") | col("new_broker"))
    )
    return changed_ranges.select(
        *READER_KEYS, "txid", *changes, "jump", outcome.alias("outcome")
    )


def coverage_spans(ranges: DataFrame) -> DataFrame:
    """Split the offsets below a consumer's highest position into disjoint ranges, each with its ``times_read``.

    Uses a sweep line over the endpoints of the latest-attempt ranges, so it stays linear even if rewinds cause many
    overlaps.
    """
    is_non_empty = col("start_offset") < col("next_offset")
    start_event = struct(
        least("start_offset", "next_offset").alias("edge"),
        is_non_empty.cast("int").alias("change"),
    )
    end_event = struct(
        col("next_offset").alias("edge"), (-is_non_empty.cast("int")).alias("change")
    )
    endpoints = latest_attempt_ranges(ranges).select(
        *READER_KEYS, inline(array(start_event, end_event))
    )
    endpoints = endpoints.groupBy(*READER_KEYS, "edge").agg(
        F.sum("change").alias("change")
    )
    block = fixed_blocks("edge", _OFFSETS_PER_SEGMENT)
    with_depth = aggregate_preceding(
        endpoints,
        READER_KEYS,
        ["edge"],
        block,
        depth=(F.sum, "change"),
        start=(F.max, "edge"),
    )
    return with_depth.select(
        *READER_KEYS,
        coalesce("start", lit(_MIN_OFFSET)).alias("start_offset"),
        col("edge").alias("next_offset"),
        coalesce("depth", lit(0)).alias("times_read"),
    )


def coverage_audit(log: DataFrame, ranges: DataFrame) -> DataFrame:
    """Count the messages below each consumer's ``high_offset`` that it missed, read once or read more than once."""
    times_read = col("times_read")
    conditions = {
        "n_missed": times_read == 0,
        "n_once": times_read == 1,
        "n_reread": times_read > 1,
    }
    messages = replay_ranges(log, coverage_spans(ranges))
    counts = messages.groupBy(READER_KEYS).agg(
        *(count_if(condition).alias(name) for name, condition in conditions.items())
    )
    readers = (
        latest_attempt_ranges(ranges)
        .groupBy(READER_KEYS)
        .agg(F.max("next_offset").alias("high_offset"))
    )
    return readers.join(counts, READER_KEYS, "left").fillna(0, list(conditions))


def missed_messages(messages: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return each distinct ``(consumer, message)`` that was skipped and never received, even through a resend."""
    spans = materialize(coverage_spans(ranges), "coverage-spans")
    n_tasks = estimate_replay_tasks(messages, spans)
    group_keys = ["consumer", "message"]
    replayed = replay_ranges(messages, spans, n_tasks).dropna(subset="message")
    replayed = distinct_within_bins(replayed, [*group_keys, "times_read"]).repartition(
        n_tasks, *group_keys
    )
    read_counts = replayed.groupBy(group_keys).agg(
        F.max("times_read").alias("times_read")
    )
    return read_counts.filter(col("times_read") == 0).drop("times_read")


def _max_offsets_between_commits(log: DataFrame, commits: DataFrame) -> DataFrame:
    """Pre-aggregate the log to the maximum ``log_offset`` per partition and time bucket; no bucket crosses a commit.

    Each arrival time is rounded up to the first commit in its second or, if no commit follows in that second, to the
    end of the second. Rounding never crosses a commit, so the log end offset as of each commit is unchanged. Only
    arrivals between two commits in the same second keep their original ``at``.
    """
    event_time = col("at")
    second = floor_div("at", MICROS_PER_SECOND).alias("second")
    commit_bounds = commits.groupBy(*PARTITION_KEYS, second).agg(
        F.min(event_time).alias("first_save"), F.max(event_time).alias("last_save")
    )
    arrivals = log.select(
        *PARTITION_KEYS, "log_offset", unix_micros("arrived_at").alias("at")
    ).select("*", second)
    arrivals = arrivals.join(
        materialize(commit_bounds, "save-spans"), [*PARTITION_KEYS, "second"], "left"
    )
    rounded_time = (
        when(event_time <= col("first_save"), col("first_save"))
        .when(event_time <= col("last_save"), event_time)
        .otherwise((col("second") + 1) * MICROS_PER_SECOND - 1)
    )
    return arrivals.groupBy(*PARTITION_KEYS, rounded_time.alias("at")).agg(
        F.max("log_offset").alias("log_offset")
    )


def _bin() -> Column:
    return floor_div("log_offset", _OFFSETS_PER_BIN)


def _offset_in_range(prefix: str = "") -> Column:
    offset = col("log_offset")
    return (col(f"{prefix}start_offset") <= offset) & (
        offset < col(f"{prefix}next_offset")
    )


def _explode_ranges(ranges: DataFrame, width: int, bucket_col: str) -> DataFrame:
    """Explode each range, clipped to ``_low`` and ``_high``, into one row per bucket of ``width`` offsets."""
    start = greatest("start_offset", "_low")
    end = least("next_offset", col("_high") + 1)
    buckets = when(
        start < end, sequence(floor_div(start, width), floor_div(end - 1, width))
    )
    return ranges.withColumn(bucket_col, explode(buckets)).drop("_low", "_high")
