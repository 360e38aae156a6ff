"""Input readers and filters shared by the named jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from millrace.operators.messages import decode_messages
from millrace.sources.datasets import read_stream, read_table

API_TOPIC = "api_events"
PAGE_TOPIC = "page_views"


def filter_by_topic(df: DataFrame, topic: str) -> DataFrame:
    """Return the rows for the given topic."""
    return df.filter(col("topic") == topic)


def read_topic_messages(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    """Read a topic's messages as text."""
    return decode_messages(
        filter_by_topic(read_table(spark, data_dir, "message_log", spread=True), topic)
    )


def read_topic_stream(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    """Stream a topic's messages as text."""
    return decode_messages(
        filter_by_topic(read_stream(spark, data_dir, "message_log", spread=True), topic)
    )


def filter_by_service(requests: DataFrame, service: str) -> DataFrame:
    """Return the requests for the given service."""
    return requests.filter(col("service") == service)
