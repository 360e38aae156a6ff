"""Top-N rankings over a stream of count updates, where each update replaces the item's previous count.

An update has ``item`` and ``item_count``, is ordered by ``reported_at`` and ``update_id``, and may have extra columns.
Every item's latest count is stored, so an item can re-enter the top N when other counts drop below its own.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from millrace.arguments import require_at_least
from millrace.functions.times import HOUR, time_bucket_index, time_bucket_from_index
from millrace.operators.dedup import latest_per_key
from millrace.operators.ranking import (
    UPDATE_ORDER,
    valid_updates,
    invalid_updates,
    top_n,
    top_n_over_time,
)
from millrace.sinks.table import Batch
from millrace.streaming.job import StreamJob, get_column_bounds

_latest_update = partial(latest_per_key, order=UPDATE_ORDER)


class LatestRanking(StreamJob):
    """Maintains the current top ``n`` items ``per`` group in ``ranking`` and writes invalid updates to ``rejected``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None,
        n: int = 10,
        per: Sequence[str] = (),
    ):
        require_at_least(1, n=n)
        super().__init__(spark, folder, n=n, per=per)
        self.n, self.per = n, per
        self.rejected = self._table("rejected")
        self.latest = self._keyed_table("latest", [*per, "item"], merge=_latest_update)
        self.ranking = self._table("ranking")

    def apply(self, rows: DataFrame, batch: Batch) -> None:
        self.rejected.append(invalid_updates(rows), batch)
        self.latest.upsert(_latest_update(valid_updates(rows), self.latest.keys), batch)
        self.ranking.replace(
            top_n(self.latest.read(), self.n, "item_count", "item", self.per), batch
        )


class RankingSnapshots(StreamJob):
    """Maintains ``snapshots``: the top ``n`` items at the end of each tick that had an update.

    A tick is a tumbling window of ``every`` seconds. Each batch recomputes the rankings from its earliest tick onward,
    starting from the counts as of the previous tick.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None, n: int = 10, every: int = 2
    ):
        require_at_least(1, n=n, every=every)
        super().__init__(spark, folder, n=n, every=every)
        self.n, self.every = n, every
        self.rejected = self._table("rejected")
        self.updates = self._keyed_table(
            "updates", ["tick", "item"], merge=_latest_update
        )
        self.baseline = self._table("baseline")
        self.snapshots = self._keyed_table("snapshots", ["tick_end", "place"])

    def apply(self, rows: DataFrame, batch: Batch) -> None:
        self.rejected.append(invalid_updates(rows), batch)
        tick = time_bucket_index("reported_at", self.every).alias("tick")
        bucketed_df = valid_updates(rows).select(
            tick, "item", "item_count", *UPDATE_ORDER
        )
        new_updates = self.updates.upsert(
            _latest_update(bucketed_df, self.updates.keys), batch
        )
        existing_df = self.snapshots.before(batch)
        if existing_df is None:
            self.snapshots.upsert(self._ranked(new_updates), batch)
        elif not new_updates.isEmpty():
            first_tick = get_column_bounds(new_updates, "tick").low
            prior_counts = self._standing_before(first_tick, batch).withColumn(
                "tick", first_tick - 1
            )
            counts = (
                self.updates.read()
                .filter(col("tick") >= first_tick)
                .unionByName(prior_counts)
            )
            is_affected = col("tick_end") > time_bucket_from_index(
                first_tick, self.every
            )
            self.snapshots.upsert(
                self._ranked(counts).filter(is_affected),
                batch,
                remove=existing_df.filter(is_affected),
            )

    def _ranked(self, counts: DataFrame) -> DataFrame:
        tick_end = time_bucket_from_index(col("tick") + 1, self.every).alias("tick_end")
        return top_n_over_time(counts, self.n, "item_count", "item").select(
            tick_end, "place", "item", "item_count"
        )

    def _standing_before(self, first_tick: Column, batch: Batch) -> DataFrame:
        """Return each item's latest update before ``first_tick``.

        ``baseline`` stores this result as of one to two hours earlier, so only newer updates are read. It advances
        about once an hour, and is rebuilt from all updates when a late update invalidates it.
        """
        tick = col("tick")
        updates = self.updates.read()
        ticks_per_hour = HOUR // self.every
        baseline = self.baseline.before(batch)
        needs_rebuild, recent_updates = False, updates
        if baseline is not None and not baseline.isEmpty():
            needs_rebuild = not baseline.filter(tick >= first_tick).isEmpty()
            if not needs_rebuild:
                recent_updates = updates.filter(
                    tick > get_column_bounds(baseline, "tick").high
                )
                updates = baseline.unionByName(recent_updates)
        if (
            needs_rebuild
            or not recent_updates.filter(
                tick < first_tick - 2 * ticks_per_hour
            ).isEmpty()
        ):
            self.baseline.replace(
                _latest_update(
                    updates.filter(tick < first_tick - ticks_per_hour), ["item"]
                ),
                batch,
            )
        return _latest_update(updates.filter(tick < first_tick), ["item"])
