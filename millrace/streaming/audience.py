"""Incremental audience reach per URL, computed from a stream of posts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from millrace.functions.times import HOUR, time_bucket_index, time_bucket_from_index
from millrace.operators.joins import semi_join
from millrace.operators.reach import reach_growth, sharded_edges
from millrace.scratch import materialize
from millrace.sinks.table import Batch
from millrace.streaming.job import StreamJob, append_new_rows


class ReachGrowth(StreamJob):
    """Maintains ``reach``: each URL's exact cumulative and incremental reach for every hour in which it was posted.

    The state holds only ``(url, hour, poster)`` rows, not the audiences. Each batch recomputes the URLs that have new
    rows, so a late post corrects its own hour and all later ones. The follower lists are flattened once, when the job
    is initialized.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None, follower_lists: DataFrame
    ):
        super().__init__(spark, folder)
        self.edges = materialize(sharded_edges(follower_lists), "follower-edges")
        self.posters = self._table("posters")
        self.reach = self._keyed_table("reach", ["url", "hour_start"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.dropna(subset="url").select(
            "url", time_bucket_index("posted_at", HOUR).alias("hour"), "poster"
        )

    def apply(self, df: DataFrame, batch: Batch) -> None:
        posts = append_new_rows(self.posters, df, batch, along="hour")
        if (previous_posts := self.posters.before(batch)) is not None:
            posts = posts.unionByName(semi_join(previous_posts, posts, ["url"]))
        growth = reach_growth(posts, self.edges, ["url"], "hour")
        hour_start = time_bucket_from_index(col("hour"), HOUR).alias("hour_start")
        self.reach.upsert(
            growth.select("url", hour_start, "newly_reached", "reach"), batch
        )
