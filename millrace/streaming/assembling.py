"""Multiway stream joins. Both jobs consume the stream returned by ``MultiwayIntervalJoin.tagged``.

Spark's stream-stream join drops rows behind the watermark and cannot limit a row to a single match. These jobs buffer
pending rows in state tables instead, and each batch reads only the state within the join window of its own rows.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from millrace.functions.times import add_seconds
from millrace.operators.assembly import MultiwayIntervalJoin
from millrace.scratch import cached, materialize
from millrace.sinks.table import Batch
from millrace.streaming.job import StreamJob, append_new_rows, get_column_bounds


class OneToOneJoin(StreamJob):
    """Maintains ``MultiwayIntervalJoin.one_to_one`` matches in ``records`` and unmatched rows in ``dead_letters``.

    A pending row is stored as expired, which is its final status if the stream ends. If a match arrives, however late
    it is delivered, the row moves from ``dead_letters`` into a joined record.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None, join_spec: MultiwayIntervalJoin
    ):
        super().__init__(
            spark, folder, columns=join_spec.columns, within=join_spec.within
        )
        self.assembly = join_spec
        self.records = self._keyed_table("records", join_spec.columns)
        self.dead_letters = self._keyed_table(
            "dead_letters", [*join_spec.keys, "side", *join_spec.values, join_spec.time]
        )

    def assembled(self) -> DataFrame:
        """Return the output columns of the fully joined records."""
        return self.records.read().select(self.assembly.fields)

    def apply(self, df: DataFrame, batch: Batch) -> None:
        join_spec = self.assembly
        matched = self.records.before(batch)
        unmatched = self.dead_letters.before(batch)
        if matched is not None:
            matched, unmatched = self._undecided_at(
                get_column_bounds(df, join_spec.time).low, matched, unmatched
            )
            state_df = join_spec.taken_apart(matched).unionByName(
                unmatched.select(df.columns)
            )
            df = df.unionByName(materialize(state_df, "reopened-sides"))
        with cached(join_spec.one_to_one(df)) as join_results:
            self.records.upsert(join_spec.records(join_results), batch, remove=matched)
            self.dead_letters.upsert(
                join_spec.leftovers(join_results), batch, remove=unmatched
            )

    def _undecided_at(
        self, min_time: Column, matched: DataFrame, unmatched: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the matched and unmatched rows that a row at ``min_time`` could affect. Earlier ones are unchanged."""
        event_time = col(self.assembly.time)
        window_start = add_seconds(min_time, -self.assembly.within)
        recent = unmatched.filter(event_time >= window_start)
        is_pending = col("waiting_since") >= window_start
        return matched.filter(col("completed_at") >= min_time), recent.filter(
            (event_time >= min_time) | is_pending
        )


class IntervalJoin(StreamJob):
    """Appends each ``MultiwayIntervalJoin.combinations`` match to ``records`` once, when its last side arrives."""

    def __init__(
        self, spark: SparkSession, folder: str | None, join_spec: MultiwayIntervalJoin
    ):
        super().__init__(
            spark, folder, columns=join_spec.columns, within=join_spec.within
        )
        self.assembly = join_spec
        self.sides = self._table("sides")
        self.records = self._table("records")

    def assembled(self) -> DataFrame:
        """Return the output columns of the joined records."""
        return self.records.read().select(self.assembly.fields)

    def apply(self, df: DataFrame, batch: Batch) -> None:
        time_col = self.assembly.time
        df = append_new_rows(self.sides, df, batch, along=time_col).withColumn(
            "is_new", lit(True)
        )
        if (state_df := self.sides.before(batch)) is not None:
            min_ts, max_ts = get_column_bounds(df, time_col)
            window = self.assembly.within
            buffered = state_df.filter(
                col(time_col).between(
                    add_seconds(min_ts, -window), add_seconds(max_ts, window)
                )
            )
            df = df.unionByName(buffered.withColumn("is_new", lit(False)))
        self.records.append(self.assembly.combinations(df, only_with="is_new"), batch)
