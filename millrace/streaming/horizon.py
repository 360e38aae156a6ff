"""Streaming deduplication within a time-to-live (TTL) window."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from millrace.arguments import require_at_least
from millrace.functions.text import fingerprint
from millrace.functions.times import add_seconds
from millrace.operators.chains import materialize_with_skew_estimate
from millrace.operators.dedup import first_per_key
from millrace.operators.horizon import mark_first_within_ttl
from millrace.operators.joins import semi_join
from millrace.sinks.table import Batch
from millrace.streaming.job import StreamJob, get_column_bounds


class HorizonDedup(StreamJob):
    """Drops a row if one with the same ``keys`` was kept in the preceding ``seconds``; see ``mark_first_within_ttl``.

    Raw key values are stored only in ``output``, and only for retained rows. The ``verdicts`` state table stores a
    fingerprint instead. Each batch ignores state more than one TTL older than its earliest row, so per-batch compute
    and memory do not grow with the age of the stream. Spark's ``dropDuplicatesWithinWatermark`` evicts state only at
    the end of a batch, which makes its output depend on micro-batch boundaries.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None,
        keys: Sequence[str],
        time: str,
        ties: Sequence[str],
        seconds: int,
    ):
        require_at_least(0, seconds=seconds)
        super().__init__(
            spark, folder, keys=keys, time=time, ties=ties, seconds=seconds
        )
        self.keys = keys
        self.time = time
        self.ties = ties
        self.seconds = seconds
        self.verdicts = self._keyed_table("verdicts", [time, *ties])
        self.output = self._keyed_table("output", [time, *ties])

    def kept(self) -> DataFrame:
        """Return the deduplicated rows."""
        return self.output.read()

    def apply(self, df: DataFrame, batch: Batch) -> None:
        hashed_df = df.withColumn("_key", fingerprint(df, self.keys))
        hashed_df, max_key_rows = materialize_with_skew_estimate(
            hashed_df, ["_key"], "fingerprinted"
        )
        candidates = hashed_df.drop(*self.keys)
        stale_df = None
        if (state_df := self.verdicts.before(batch)) is not None:
            event_time = col(self.time)
            min_time = get_column_bounds(hashed_df, self.time).low
            recent_state = state_df.filter(
                event_time >= add_seconds(min_time, -self.seconds)
            )
            # Re-evaluate stored rows that follow a late row. The late row supplies their raw key values.
            matched_state = semi_join(
                recent_state.filter(col("kept") | (event_time >= min_time)),
                hashed_df,
                ["_key"],
            )
            matched_state, max_state_key_rows = materialize_with_skew_estimate(
                matched_state, ["_key"], "remembered"
            )
            max_key_rows += max_state_key_rows
            candidates = candidates.unionByName(matched_state.drop("kept"))
            stale_df = matched_state.filter("kept")
        flagged = mark_first_within_ttl(
            candidates,
            ["_key"],
            self.time,
            self.ties,
            self.seconds,
            largest=max_key_rows,
        )
        flagged = self.verdicts.upsert(flagged, batch)
        key_values = first_per_key(
            hashed_df, ["_key"], [self.time], hashed=True
        ).select("_key", *self.keys)
        # Even a hot key contributes only one retained row per TTL window to this join.
        self.output.upsert(
            flagged.filter("kept").join(key_values, "_key").select(df.columns),
            batch,
            remove=stale_df,
        )
