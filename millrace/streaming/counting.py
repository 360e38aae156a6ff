"""Idempotent counts over a stream of numbered batches that may be replayed.

``txid`` is the producer's batch number. A micro-batch may contain several producer batches or part of one. Replayed
rows are deduplicated and have no effect. Late rows for an already stored batch *reopen* that batch and all later
ones, meaning their stored results are recomputed. An in-order stream never reopens a batch.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, coalesce, col, desc, expr, lit, shiftright

from millrace.arguments import require_at_least
from millrace.operators.counts import (
    add_up,
    count_by_key,
    cumulative_count_changes,
    subtract_counts,
    running_total_by_batch,
)
from millrace.operators.dedup import latest_per_key
from millrace.operators.histograms import bucket_deltas, histogram_history
from millrace.operators.joins import semi_join
from millrace.scratch import materialize
from millrace.sinks.table import Batch
from millrace.streaming.job import StreamJob, get_column_bounds

# Each row of the seen table holds a bitmap of 64 consecutive offsets.
_OFFSET_BLOCK = ["txid", "partition_id", "block"]


class _Arrivals(NamedTuple):
    """A micro-batch's ``unseen`` messages, their minimum txid (``first``), and whether they reopen stored batches."""

    unseen: DataFrame
    first: Column
    reopens: bool
    is_one_new_batch: bool


class _IdempotentJob(StreamJob):
    """Deduplicates messages by ``partition_id`` and ``log_offset``, using a bitmap with one bit per message."""

    def __init__(self, spark: SparkSession, folder: str | None, **definition: object):
        super().__init__(spark, folder, **definition)
        self.seen = self._keyed_table("seen", _OFFSET_BLOCK, merge=_merge_bitmaps)

    def _take_in(self, df: DataFrame, batch: Batch, *columns: str) -> _Arrivals:
        offset_mask = expr("shiftleft(1L, int(log_offset & 63))").alias("bits")
        offsets_df = df.select(
            "txid",
            "partition_id",
            shiftright("log_offset", 6).alias("block"),
            offset_mask,
            *columns,
        )
        unseen_df = materialize(offsets_df.distinct(), "messages")
        min_txid, max_txid = unseen_df.agg(F.min("txid"), F.max("txid")).first()
        seen_df = self.seen.before(batch)
        max_stored_txid = None
        if seen_df is not None and min_txid is not None:
            seen_df = seen_df.filter(col("txid") >= min_txid).withColumnRenamed(
                "bits", "known"
            )
            max_stored_txid = seen_df.agg(F.max("txid")).first()[0]
        if max_stored_txid is not None:
            is_new = coalesce("known", lit(0)).bitwiseAND(col("bits")) == 0
            unseen_df = materialize(
                unseen_df.join(seen_df, _OFFSET_BLOCK, "left")
                .filter(is_new)
                .drop("known"),
                "unseen",
            )
            min_txid, max_txid = unseen_df.agg(F.min("txid"), F.max("txid")).first()
        reopens = (
            None not in (min_txid, max_stored_txid) and min_txid <= max_stored_txid
        )
        self.seen.upsert(_merge_bitmaps(unseen_df, _OFFSET_BLOCK), batch)
        is_one_new_batch = min_txid is not None and min_txid == max_txid and not reopens
        return _Arrivals(
            unseen_df, lit(min_txid).cast("bigint"), reopens, is_one_new_batch
        )


def _merge_bitmaps(marks: DataFrame, keys: Sequence[str]) -> DataFrame:
    return marks.groupBy(*keys).agg(bit_or("bits").alias("bits"))


def _get_latest_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest counts per key. ``txid``, ``n`` and ``prev_n`` never decrease, so ``max`` avoids a sort."""
    max_exprs = (
        F.max(col_name).alias(col_name) for col_name in ("txid", "n", "prev_n")
    )
    return counts.groupBy(*keys).agg(*max_exprs).select(counts.columns)


class GlobalCount(_IdempotentJob):
    """Maintains the distinct message count: ``total`` with the ``txid`` that last changed it, and its ``history``."""

    def __init__(self, spark: SparkSession, folder: str | None):
        super().__init__(spark, folder)
        self.history = self._keyed_table("history", ["txid"])

    def total(self) -> DataFrame:
        """Return the running total and the batch that last changed it."""
        return (
            self.history.read().orderBy(desc("txid")).limit(1).select("txid", "total")
        )

    def apply(self, df: DataFrame, batch: Batch) -> None:
        arrivals = self._take_in(df, batch)
        counts = count_by_key(arrivals.unseen, ["txid"], "batch_messages")
        base_total = 0
        if (history_df := self.history.before(batch)) is not None:
            is_reopened = col("txid") >= arrivals.first
            counts = add_up(
                counts.unionByName(history_df.filter(is_reopened).drop("total")),
                ["txid"],
            )
            base_total = (
                history_df.filter(~is_reopened).agg(F.max("total")).first()[0] or 0
            )
        totals_df = running_total_by_batch(counts, col("batch_messages"), "total")
        self.history.upsert(
            totals_df.withColumn("total", col("total") + base_total), batch
        )


class CountChanges(_IdempotentJob):
    """Maintains ``n, prev_n, txid`` per non-null key: latest values in ``counts``, per-batch values in ``changes``."""

    def __init__(
        self, spark: SparkSession, folder: str | None, key: str, **definition: object
    ):
        super().__init__(spark, folder, key=key, **definition)
        self.key = key
        self.changes = self._keyed_table("changes", ["txid", key])
        self.counts = self._keyed_table("counts", [key], merge=_get_latest_counts)

    def apply(self, df: DataFrame, batch: Batch) -> None:
        arrivals = self._take_in(df, batch, self.key)
        changes_df = self.changes.upsert(self._changes_by(arrivals, batch), batch)
        self.counts.upsert(
            (
                changes_df
                if arrivals.is_one_new_batch
                else _get_latest_counts(changes_df, [self.key])
            ),
            batch,
        )
        self._pass_on(arrivals, changes_df, batch)

    def _changes_by(self, arrivals: _Arrivals, batch: Batch) -> DataFrame:
        """Return count changes for keys with new messages, starting at the earliest ``txid`` of those messages."""
        key = self.key
        increments_df = count_by_key(arrivals.unseen.dropna(subset=key), ["txid", key])
        if (base_counts_df := self.counts.before(batch)) is None:
            return cumulative_count_changes(increments_df, key)
        if arrivals.reopens:
            reopened_df = semi_join(
                self.changes.before(batch).filter(col("txid") >= arrivals.first),
                increments_df,
                [key],
            )
            stored_increments_df = reopened_df.select(
                "txid", key, (col("n") - coalesce("prev_n", lit(0))).alias("n")
            )
            base_counts_df = subtract_counts(
                semi_join(base_counts_df, increments_df, [key]),
                stored_increments_df,
                key,
            )
            increments_df = add_up(
                increments_df.unionByName(stored_increments_df), ["txid", key]
            )
        elif arrivals.is_one_new_batch:
            joined_df = increments_df.join(
                base_counts_df.select(key, col("n").alias("prev_n")), key, "left"
            )
            return joined_df.withColumn("n", col("n") + coalesce("prev_n", lit(0)))
        return cumulative_count_changes(increments_df, key, base_counts_df)

    def _pass_on(
        self, arrivals: _Arrivals, changes_df: DataFrame, batch: Batch
    ) -> None:
        """Hook for subclasses to propagate the batch's count changes to downstream tables."""


class BucketDeltas(CountChanges):
    """Also maintains ``deltas``: the additions and retractions that incrementally update a histogram of the counts."""

    def __init__(
        self, spark: SparkSession, folder: str | None, key: str, width: int = 10
    ):
        require_at_least(1, width=width)
        super().__init__(spark, folder, key, width=width)
        self.width = width
        self.deltas = self._keyed_table("deltas", ["txid", key, "bucket"])

    def _pass_on(
        self, arrivals: _Arrivals, changes_df: DataFrame, batch: Batch
    ) -> None:
        stale_df = None
        if arrivals.reopens:
            reopened_df = self.deltas.before(batch).filter(
                col("txid") >= arrivals.first
            )
            stale_df = semi_join(reopened_df, changes_df, ["txid", self.key])
        self.deltas.upsert(
            bucket_deltas(changes_df, self.key, self.width), batch, remove=stale_df
        )


class LiveHistogram(CountChanges):
    """Also maintains ``buckets`` (``n_keys, txid`` per bucket) and ``history`` (the histogram after each batch)."""

    def __init__(
        self, spark: SparkSession, folder: str | None, key: str, width: int = 10
    ):
        require_at_least(1, width=width)
        super().__init__(spark, folder, key, width=width)
        self.width = width
        self.history = self._keyed_table("history", ["txid", "bucket"])
        self.buckets = self._table("buckets")

    def _pass_on(
        self, arrivals: _Arrivals, changes_df: DataFrame, batch: Batch
    ) -> None:
        txid, min_txid = col("txid"), arrivals.first
        base_histogram_df = self.buckets.before(batch)
        batches_df = arrivals.unseen
        stale_df = None
        if arrivals.reopens:
            history_df = self.history.before(batch)
            base_histogram_df = history_df.filter(
                txid
                == get_column_bounds(history_df.filter(txid < min_txid), "txid").high
            )
            changes_df = self.changes.read().filter(txid >= min_txid)
            batches_df = self.seen.read().filter(txid >= min_txid)
            stale_df = history_df.filter(txid >= min_txid)
        elif (
            base_histogram_df is not None
            and not arrivals.is_one_new_batch
            and batches_df.isEmpty()
        ):
            return

        # Seed the running totals by treating the previous histogram as extra deltas in the first batch.
        deltas_df = bucket_deltas(changes_df, self.key, self.width).select(
            "txid", "bucket", "delta"
        )
        if base_histogram_df is not None:
            deltas_df = deltas_df.union(
                base_histogram_df.select(min_txid, "bucket", "n_keys")
            )
        if arrivals.is_one_new_batch:
            latest_df = self.history.upsert(
                add_up(deltas_df, ["txid", "bucket"]).withColumnRenamed(
                    "delta", "n_keys"
                ),
                batch,
            )
        else:
            upserted_df = self.history.upsert(
                histogram_history(deltas_df, batches_df), batch, remove=stale_df
            )
            latest_df = latest_per_key(upserted_df, ["bucket"], ["txid"])
        self.buckets.replace(latest_df, batch)
