"""Count deliveries of each payload without keeping payloads in the state store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from millrace.functions.text import fingerprint
from millrace.operators.dedup import first_per_key
from millrace.scratch import materialize
from millrace.sinks.table import Batch
from millrace.streaming.job import StreamJob


class ResendCounts(StreamJob):
    """Maintains ``resent``: the delivery count and first and last arrival of each duplicated ``message`` per ``topic``.

    State is keyed by fingerprint. A count changes only in a batch that contains the message, so messages are unioned
    with the counts and joined within the batch. Only messages delivered more than once are stored.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str | None):
        super().__init__(spark, folder)
        self.resent = self._keyed_table("resent", ["topic", "message"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        messages = stream.select(
            "topic",
            fingerprint(stream, ["message"]).alias("text"),
            "message",
            "arrived_at",
        )
        counts = messages.groupBy("topic", "text").agg(
            count("*").alias("n_deliveries"),
            F.min("arrived_at").alias("first_at"),
            F.max("arrived_at").alias("last_at"),
        )
        return counts.filter(col("n_deliveries") > 1).unionByName(
            messages.drop("arrived_at"), allowMissingColumns=True
        )

    def apply(self, rows: DataFrame, batch: Batch) -> None:
        rows = materialize(rows, "deliveries")
        join_keys = ["text", "topic"]
        # Counts and messages are in separate files. Unlike dropna, these filters push down, enabling file skipping.
        counts = rows.filter(col("n_deliveries").isNotNull()).drop("message")
        messages = rows.filter(col("message").isNotNull()).select(*join_keys, "message")
        # Duplicates compress so well that an inner join could underestimate the messages' size and broadcast them.
        duplicates = messages.join(counts, join_keys, "left").dropna(
            subset=["message", "n_deliveries"]
        )
        # All rows for a key are identical at this point, so the sort order does not matter.
        self.resent.upsert(
            first_per_key(duplicates, join_keys, ["first_at"], hashed=True).drop(
                "text"
            ),
            batch,
        )
