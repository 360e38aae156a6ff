"""Ingestion health reports: throughput, duplicates and lateness."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
)

from millrace.arguments import require_at_least
from millrace.functions.text import fingerprint
from millrace.functions.times import (
    HOUR,
    floor_div,
    seconds_between,
    time_bucket_index,
    time_bucket_start,
    time_bucket_from_index,
)
from millrace.operators.joins import lookup
from millrace.operators.ordered import fixed_blocks, aggregate_preceding, running_total

# The integer sort column is unique within each key, so a block's width also bounds its row count.
_BLOCK_SIZE = 1 << 18


def throughput(
    rows: DataFrame, keys: Sequence[str], time: str, every: int = 5
) -> DataFrame:
    """Report the count, running total and cumulative mean rate per key and non-empty bucket of ``every`` seconds."""
    require_at_least(1, every=every)
    buckets = rows.groupBy(*keys, time_bucket_index(time, every).alias("tick")).agg(
        count("*").alias("n_messages")
    )
    block = fixed_blocks("tick", _BLOCK_SIZE)
    buckets = aggregate_preceding(
        buckets,
        keys,
        ["tick"],
        block,
        before=(F.sum, "n_messages"),
        first=(F.min, "tick"),
    )
    total = coalesce("before", lit(0)) + col("n_messages")
    elapsed_seconds = (col("tick") + 1 - coalesce("first", "tick")) * every
    return buckets.select(
        *keys,
        time_bucket_from_index(col("tick") + 1, every).alias("tick_end"),
        "n_messages",
        total.alias("total_messages"),
        (total / elapsed_seconds).alias("mean_rate"),
        floor_div(total, elapsed_seconds).alias("rows_per_sec"),
    )


def duplicate_audit(events: DataFrame) -> DataFrame:
    """Count seen, kept, duplicate and unparsed (null ``event_type``) ``message`` payloads per hour of ``arrived_at``.

    One pass computes two grouping sets: by payload, which is kept in its first hour, and by hour, for the totals.
    """
    keyed = events.withColumns(
        {
            "text": fingerprint(events, ["message"]),
            "hour": time_bucket_index("arrived_at", HOUR),
        }
    )
    groups = keyed.groupingSets([["text"], ["hour"]], "text", "hour").agg(
        F.min("arrived_at").alias("first_at"),
        count("*").alias("n"),
        count_if(col("event_type").isNull()).alias("n_untyped"),
    )
    is_hourly_total = col("text").isNull()
    n_seen = F.sum(when(is_hourly_total, col("n")))
    n_kept = count("text")
    return groups.groupBy(time_bucket_start("first_at", HOUR).alias("hour_start")).agg(
        n_seen.alias("seen"),
        n_kept.alias("kept"),
        (n_seen - n_kept).alias("duplicates"),
        F.sum(when(is_hourly_total, col("n_untyped"))).alias("parse_errors"),
    )


def key_audit(
    payloads: DataFrame, candidates: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Compare candidate deduplication keys by how many rows each keeps and how many distinct payloads it would lose.

    ``payloads`` has one row per distinct payload, with its occurrence count in ``copies``. The full payload is always
    reported as the key ``payload``.
    """
    key_counts = [
        count_distinct(struct(*columns)).alias(name)
        for name, columns in candidates.items()
    ]
    totals = payloads.agg(
        coalesce(F.sum("copies"), lit(0)).alias("seen"),
        count("*").alias("payload"),
        *key_counts,
    )
    per_key = totals.unpivot(
        ["seen", col("payload").alias("texts")],
        ["payload", *candidates],
        "key_name",
        "kept",
    )
    return per_key.select(
        "key_name",
        "seen",
        "kept",
        (col("seen") - col("kept")).alias("duplicates"),
        (col("texts") - col("kept")).alias("lost_payloads"),
    )


def lateness(
    rows: DataFrame,
    keys: Sequence[str],
    event_time: str,
    arrival_time: str,
    late_after: int = 300,
) -> DataFrame:
    """Report per key how many rows arrived early or over ``late_after`` seconds late, and the exact p99 delay.

    The percentile is computed from a running total over the distinct delays, so no task holds all of a key's values.
    """
    delay, n = col("delay"), col("n")
    timed = rows.dropna(subset=[event_time, arrival_time])
    delays = timed.groupBy(
        *keys, seconds_between(event_time, arrival_time).alias("delay")
    ).agg(count("*").alias("n"))
    totals = delays.groupBy(*keys).agg(F.sum(n).alias("total"))
    ranked = lookup(
        running_total(
            delays, keys, ["delay"], fixed_blocks(delay, _BLOCK_SIZE), n, "up_to"
        ),
        totals,
        keys,
    )
    return ranked.groupBy(*keys).agg(
        F.sum(n).alias("n_messages"),
        F.sum(when(delay < 0, n).otherwise(0)).alias("n_early"),
        F.sum(when(delay > late_after, n).otherwise(0)).alias("n_late"),
        F.min(when(col("up_to") * 100 >= col("total") * 99, delay)).alias("p99_delay"),
        F.max(delay).alias("max_delay"),
    )
