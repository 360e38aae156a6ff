"""Per-session aggregates over a topic of API events keyed by session."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from millrace.functions.text import fingerprint, decode_utf8
from millrace.operators.dedup import deduplicate_stream
from millrace.operators.messages import extract_api_events
from millrace.sinks.table import Batch
from millrace.streaming.job import StreamJob


class SessionSummaries(StreamJob):
    """Maintains ``sessions``: total and distinct message counts and first and last event time per ``session_key``.

    Unkeyed messages are grouped under the null key, and sessions never time out. The state store holds a fingerprint of
    each message. Each batch writes one partial aggregate per affected key, which the table merges with earlier ones.
    """

    def __init__(self, spark: SparkSession, folder: str | None):
        super().__init__(spark, folder)
        self.sessions = self._keyed_table("sessions", ["session_key"], merge=_summarize)

    def prepare(self, stream: DataFrame) -> DataFrame:
        decoded = stream.select(
            decode_utf8("msg_key").alias("session_key"),
            decode_utf8("payload").alias("message"),
        )
        time_cols = (
            col("event_time").alias(name) for name in ("first_time", "last_time")
        )
        messages = extract_api_events(decoded).select(
            "session_key", *time_cols, lit(1).alias("n_messages")
        )
        events = deduplicate_stream(
            decoded.select(
                "session_key", fingerprint(decoded, ["message"]).alias("text")
            )
        )
        return messages.unionByName(
            events.select("session_key", lit(1).alias("n_events")),
            allowMissingColumns=True,
        )

    def apply(self, rows: DataFrame, batch: Batch) -> None:
        self.sessions.upsert(_summarize(rows, self.sessions.keys), batch)


def _summarize(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    agg_funcs = {
        "n_messages": F.sum,
        "n_events": F.sum,
        "first_time": F.min,
        "last_time": F.max,
    }
    return rows.groupBy(*keys).agg(
        *(agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
    )
