"""Apply a user-defined reducer to a stream's rows, in order within each key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from millrace.operators.custom import Reducer, reduce_in_order
from millrace.operators.joins import lookup, semi_join, anti_join
from millrace.sinks.table import Batch
from millrace.streaming.job import StreamJob


class OrderedReduction(StreamJob):
    """Maintains per-key state by reducing rows sorted by the integer ``order`` columns. Keys never expire.

    Each batch resumes from the stored states. Reducer steps are not reversible, so a key that receives an out-of-order
    row is recomputed from ``history``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None,
        keys: Sequence[str],
        order: Sequence[str],
        reducer: Reducer,
    ):
        super().__init__(spark, folder, keys=keys, order=order, state=reducer.schema)
        self.keys = keys
        self.order = order
        self.reducer = reducer
        self.history = self._table("history")
        self.states = self._keyed_table("states", keys)

    def results(self) -> DataFrame:
        """Return each key with its state fields."""
        return self.states.read().drop("folded_up_to")

    def apply(self, rows: DataFrame, batch: Batch) -> None:
        keys, sort_key = self.keys, struct(*self.order)
        rows = self.history.append(rows, batch)
        prior_states = self.states.before(batch)
        if prior_states is not None:
            min_sort_keys = rows.groupBy(*keys).agg(F.min(sort_key).alias("_start"))
            prior_states = lookup(
                semi_join(prior_states, rows, keys), min_sort_keys, keys
            )
            invalidated_states = prior_states.filter(
                col("_start") < col("folded_up_to")
            )
            if not invalidated_states.isEmpty():
                rows = rows.unionByName(
                    semi_join(self.history.before(batch), invalidated_states, keys)
                )
                prior_states = anti_join(prior_states, invalidated_states, keys)
        states = reduce_in_order(rows, keys, self.order, self.reducer, prior_states)
        self.states.upsert(
            lookup(
                states,
                rows.groupBy(*keys).agg(F.max(sort_key).alias("folded_up_to")),
                keys,
            ),
            batch,
        )
