"""Sliding window aggregations over pre-aggregated time buckets.

Spark's ``window`` replicates every input row into each window that contains it. Here rows are first aggregated by key
and time bucket (one slide interval long), so only the aggregated rows are replicated.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    least,
    lit,
    sequence,
    unix_micros,
    when,
)

from millrace.arguments import require_at_least
from millrace.functions.times import add_seconds, seconds_between, time_bucket_start
from millrace.operators.counts import add_up, count_by_key
from millrace.operators.ordered import balanced_blocks, with_lag


def count_by_time_bucket(
    df: DataFrame, keys: Sequence[str], time_col: str, seconds: int
) -> DataFrame:
    """Return ``slot_start, keys, n`` for time buckets of ``seconds``, dropping rows with a null key or timestamp."""
    require_at_least(1, seconds=seconds)
    bucketed = df.dropna(subset=[*keys, time_col]).withColumn(
        "slot_start", time_bucket_start(time_col, seconds)
    )
    return count_by_key(bucketed, ["slot_start", *keys])


@dataclass(frozen=True)
class SlidingWindow:
    """A window of ``length`` seconds that advances every ``slide`` seconds.

    The length is rounded down to a multiple of the slide interval and must span at least two intervals.
    """

    length: int = 300
    slide: int = 60

    def __post_init__(self) -> None:
        require_at_least(1, slide=self.slide)
        require_at_least(2 * self.slide, length=self.length)

    @property
    def slots(self) -> int:
        """The number of time buckets per window."""
        return self.length // self.slide

    def spread(self, buckets: DataFrame) -> DataFrame:
        """Replicate each row into every window containing its bucket, replacing ``slot_start`` with ``window_end``."""
        return self._aged(buckets, self.slots).drop("_age")

    def slots_of(self, windows: DataFrame) -> DataFrame:
        """Return the ``slot_start`` of each time bucket in the windows that end at ``window_end``."""
        ages = windows.select(
            "window_end", explode(sequence(lit(1), lit(self.slots))).alias("age")
        )
        return ages.select(
            add_seconds("window_end", -col("age") * self.slide).alias("slot_start")
        )

    def counts(
        self, bucket_counts: DataFrame, keys: Sequence[str], with_zeros: bool = False
    ) -> DataFrame:
        """Aggregate the output of ``count_by_time_bucket`` into ``window_end, keys, n``.

        ``with_zeros`` also emits a single zero count when a key expires from the window, so rankings can drop it.
        """
        windowed = self._aged(bucket_counts, self.slots + with_zeros)
        count_expr = when(col("_age") <= self.slots, col("n")).otherwise(0)
        return add_up(
            windowed.select("window_end", *keys, count_expr.alias("n")),
            ["window_end", *keys],
        )

    def covered_seconds(self, start_time: Column) -> Column:
        """Return the seconds from ``start_time`` to ``window_end``, capped at the window length."""
        return least(
            seconds_between(start_time, "window_end"), lit(self.slots * self.slide)
        ).cast("int")

    def _aged(self, buckets: DataFrame, max_age: int) -> DataFrame:
        exploded = buckets.withColumn("_age", explode(sequence(lit(1), lit(max_age))))
        window_end = add_seconds("slot_start", col("_age") * self.slide)
        return exploded.select(window_end.alias("window_end"), "*").drop("slot_start")


def elapsed_since_nth(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tiebreaker: str,
    places: int,
    start: Column,
) -> DataFrame:
    """Add ``elapsed_seconds`` since the row ``places`` rows earlier for the same key, or since ``start`` if none.

    This measures the duration of a count-based window. The integer ``tiebreaker`` column orders equal timestamps.
    """
    require_at_least(1, places=places)
    block = balanced_blocks(df, unix_micros(time_col), tiebreaker, only_hot=keys)
    lagged = with_lag(
        df, keys, [time_col, tiebreaker], block, time_col, places, "_since"
    )
    return lagged.withColumn(
        "elapsed_seconds", seconds_between(coalesce("_since", start), time_col)
    ).drop("_since")
