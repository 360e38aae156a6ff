"""Streaming counts and rankings over time windows.

Each micro-batch merges its counts into a stored table. No state is held in memory between batches, so a key costs
nothing once it has left the window, and no watermark is needed: a row is counted in its windows however late it
arrives. ``ClosedWindowTop`` is the exception, for consumers that need final, immutable results.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    greatest,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    median,
    timestamp_micros,
    unix_micros,
    when,
)

from millrace.arguments import require_at_least
from millrace.functions.sketches import DEFAULT_PRECISION, distinct_sketch
from millrace.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    add_seconds,
    time_bucket_index,
    time_bucket_start,
)
from millrace.operators.counts import add_up
from millrace.operators.joins import semi_join
from millrace.operators.ranking import top_n
from millrace.operators.windows import SlidingWindow, count_by_time_bucket
from millrace.scratch import cached
from millrace.sinks.table import Batch
from millrace.streaming.job import StreamJob, get_column_bounds


class SlotCounts(StreamJob):
    """Maintains ``slots``: the count ``n`` per key and time bucket of ``seconds`` seconds."""

    def __init__(
        self, spark: SparkSession, folder: str | None, key: str, time: str, seconds: int
    ):
        require_at_least(1, seconds=seconds)
        super().__init__(spark, folder, key=key, time=time, seconds=seconds)
        self.key = key
        self.time = time
        self.seconds = seconds
        self.slots = self._keyed_table("slots", ["slot_start", key], merge=add_up)

    def apply(self, df: DataFrame, batch: Batch) -> None:
        self.slots.upsert(
            count_by_time_bucket(df, [self.key], self.time, self.seconds), batch
        )


class RollingCounts(StreamJob):
    """Maintains ``counts``: the count ``n`` per key and sliding window; see ``SlidingWindow.counts``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None,
        key: str,
        time: str,
        window: SlidingWindow,
        with_zeros: bool = False,
    ):
        super().__init__(
            spark, folder, key=key, time=time, window=window, with_zeros=with_zeros
        )
        self.key = key
        self.time = time
        self.window = window
        self.with_zeros = with_zeros
        self.counts = self._keyed_table("counts", ["window_end", key], merge=add_up)

    def with_actual_seconds(self) -> DataFrame:
        """Return the counts with each window's effective duration, which is shorter at the start of the stream."""
        counts = self.counts.read()
        stream_start = add_seconds(
            get_column_bounds(counts, "window_end").low, -self.window.slide
        )
        return counts.withColumn(
            "actual_seconds", self.window.covered_seconds(stream_start)
        )

    def apply(self, df: DataFrame, batch: Batch) -> None:
        bucket_counts = count_by_time_bucket(
            df, [self.key], self.time, self.window.slide
        )
        self.counts.upsert(
            self.window.counts(bucket_counts, [self.key], self.with_zeros), batch
        )


class RollingTop(StreamJob):
    """Maintains ``rankings``: the ``n`` most frequent keys in each sliding window.

    Each batch re-ranks only the windows it affects. Rows that match the optional ``late`` predicate are appended to
    ``late_rows`` and excluded from the counts.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None,
        key: str,
        time: str,
        window: SlidingWindow,
        n: int,
        late: Column | None = None,
    ):
        require_at_least(1, n=n)
        super().__init__(
            spark, folder, key=key, time=time, window=window, n=n, late=late
        )
        self.key = key
        self.time = time
        self.window = window
        self.n = n
        self.late = late
        self.late_rows = self._table("late")
        self.slots = self._keyed_table("slots", ["slot_start", key], merge=add_up)
        self.rankings = self._keyed_table("rankings", ["window_end", "place"])

    def apply(self, df: DataFrame, batch: Batch) -> None:
        if self.late is None:
            self._count_and_rank(df, batch)
            return
        is_late = self.late.eqNullSafe(True)
        with cached(df):
            self.late_rows.append(df.filter(is_late), batch)
            self._count_and_rank(df.filter(~is_late), batch)

    def _count_and_rank(self, df: DataFrame, batch: Batch) -> None:
        upserted = self.slots.upsert(
            count_by_time_bucket(df, [self.key], self.time, self.window.slide), batch
        )
        is_first_batch = self.slots.before(batch) is None
        counts = (
            self.window.counts(upserted, [self.key])
            if is_first_batch
            else self._windows_touched_by(upserted)
        )
        self.rankings.upsert(
            top_n(counts, self.n, "n", self.key, per=["window_end"]), batch
        )

    def _windows_touched_by(self, upserted: DataFrame) -> DataFrame:
        """Return the counts of all keys in the windows that contain any of the ``upserted`` time buckets."""
        affected_windows = self.window.spread(upserted.select("slot_start").distinct())
        buckets = self.window.slots_of(affected_windows)
        in_range_df = self.slots.read().filter(
            col("slot_start").between(*get_column_bounds(buckets, "slot_start"))
        )
        counts = self.window.counts(
            semi_join(in_range_df, buckets, ["slot_start"]), [self.key]
        )
        return semi_join(counts, affected_windows, ["window_end"])


class ClosedWindowTop(StreamJob):
    """Appends the ``n`` most frequent keys in each sliding window to ``rankings`` once the window has closed.

    A window closes when the maximum observed event time is ``wait`` seconds past its end. A row is counted in all of
    its windows that are still open, and is appended to ``late_rows`` if they have all closed.

    To stop a bad timestamp from closing every window, an event time advances the watermark only if its day is at most
    one day after the median day of both its own batch and the previous one. Rows beyond that limit are still counted
    when their own windows close.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None,
        key: str,
        time: str,
        window: SlidingWindow,
        n: int,
        wait: int,
    ):
        require_at_least(1, n=n)
        require_at_least(0, wait=wait)
        super().__init__(
            spark, folder, key=key, time=time, window=window, n=n, wait=wait
        )
        self.key = key
        self.time = time
        self.window = window
        self.n = n
        self.wait = wait
        self.late_rows = self._table("late")
        self.slots = self._keyed_table("slots", ["slot_start", key], merge=add_up)
        self.clock = self._table("clock")
        self.rankings = self._table("rankings")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.dropna(subset=[self.key, self.time])

    def apply(self, df: DataFrame, batch: Batch) -> None:
        duration = self.window.slots * self.window.slide
        prev_state = self.clock.before(batch)
        prev_watermark, prev_median_day = (
            (None, None) if prev_state is None else prev_state.first()
        )

        def is_closed(window_end: Column, watermark: int | None) -> Column:
            return (
                lit(False)
                if watermark is None
                else window_end <= timestamp_micros(lit(watermark))
            )

        with cached(df):
            is_late = is_closed(
                add_seconds(time_bucket_start(self.time, self.window.slide), duration),
                prev_watermark,
            )
            self.late_rows.append(df.filter(is_late), batch)
            self.slots.upsert(
                count_by_time_bucket(
                    df.filter(~is_late), [self.key], self.time, self.window.slide
                ),
                batch,
            )
            new_watermark = (
                self.clock.replace(
                    self._clock_after(df, prev_watermark, prev_median_day), batch
                )
                .first()
                .watermark
            )

        bucket_cutoff = (
            None
            if prev_watermark is None
            else prev_watermark - duration * MICROS_PER_SECOND
        )
        bucket_start = col("slot_start")
        end = col("window_end")
        buckets = self.slots.read().filter(
            is_closed(bucket_start, new_watermark)
            & ~is_closed(bucket_start, bucket_cutoff)
        )
        final_counts = self.window.counts(buckets, [self.key]).filter(
            is_closed(end, new_watermark) & ~is_closed(end, prev_watermark)
        )
        self.rankings.append(
            top_n(final_counts, self.n, "n", self.key, per=["window_end"]), batch
        )

    def _clock_after(
        self, df: DataFrame, prev_watermark: int | None, prev_median_day: int | None
    ) -> DataFrame:
        """Return one row: the ``watermark`` in microseconds and the median ``day`` of the last non-empty batch."""
        day = time_bucket_index(self.time, 24 * HOUR)
        median_day = lit(df.agg(floor(median(day))).first()[0]).cast("bigint")
        max_event_time = F.max(
            when(
                day <= least(median_day, lit(prev_median_day)) + 1,
                unix_micros(self.time),
            )
        )
        return df.agg(
            greatest(
                max_event_time - self.wait * MICROS_PER_SECOND, lit(prev_watermark)
            ).alias("watermark"),
            coalesce(median_day, lit(prev_median_day)).alias("day"),
        )


class RollingDistinct(StreamJob):
    """Estimates the distinct count of ``column`` per sliding window from one bounded-size HLL sketch per bucket."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None,
        column: str,
        time: str,
        window: SlidingWindow,
        precision: int = DEFAULT_PRECISION,
    ):
        super().__init__(
            spark,
            folder,
            column=column,
            time=time,
            slide=window.slide,
            precision=precision,
        )
        self.time, self.window = time, window
        self.sketch = distinct_sketch(column, precision)
        self.slots = self._keyed_table("slots", ["slot_start"], merge=self._merge)

    def estimates(self) -> DataFrame:
        """Return each ``window_end`` with its exact row count ``n`` and ``approx_distinct``."""
        windows = self._merge(self.window.spread(self.slots.read()), ["window_end"])
        return windows.select(
            "window_end", "n", hll_sketch_estimate("sketch").alias("approx_distinct")
        )

    def apply(self, df: DataFrame, batch: Batch) -> None:
        buckets = df.dropna(subset=self.time).groupBy(
            time_bucket_start(self.time, self.window.slide).alias("slot_start")
        )
        self.slots.upsert(
            buckets.agg(count("*").alias("n"), self.sketch.alias("sketch")), batch
        )

    @staticmethod
    def _merge(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        return df.groupBy(*keys).agg(
            F.sum("n").alias("n"), hll_union_agg("sketch").alias("sketch")
        )


class HeavyHitters(StreamJob):
    """Finds a stream's most frequent keys using about ``capacity`` counters, regardless of key cardinality.

    This is a mergeable Misra-Gries summary. Each batch's counts are merged in and the largest are retained; the
    largest evicted count is then subtracted from every counter. Counts are never overestimated, and are underestimated
    by at most 1 / (capacity + 1) of the total row count, which the summary stores under the null key.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None, key: str, capacity: int = 2_000
    ):
        require_at_least(1, capacity=capacity)
        super().__init__(spark, folder, key=key, capacity=capacity)
        self.key, self.capacity = key, capacity
        self.summary = self._table("summary")

    def frequent(self, one_in: int) -> DataFrame:
        """Return the keys whose estimated count ``approx_n`` is at least ``1 / one_in`` of the total row count."""
        summary = self.summary.read()
        total = get_column_bounds(summary, "n").high
        frequent_df = summary.dropna(subset=self.key).filter(col("n") * one_in >= total)
        return frequent_df.select(self.key, col("n").alias("approx_n"))

    def apply(self, df: DataFrame, batch: Batch) -> None:
        counts = df.dropna(subset=self.key).rollup(self.key).agg(count("*").alias("n"))
        # Reserve two extra rows for the total and the largest evicted count.
        summary_size = self.capacity + 2
        if (summary := self.summary.before(batch)) is not None:
            evicted_row = summary.filter(col("place") == summary_size).first()
            decrement = when(col(self.key).isNull(), 0).otherwise(
                evicted_row["n"] if evicted_row else 0
            )
            counts = add_up(
                counts.union(summary.select(self.key, col("n") - decrement)), [self.key]
            )
        self.summary.replace(top_n(counts, summary_size, "n", self.key), batch)
