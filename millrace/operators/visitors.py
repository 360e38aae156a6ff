"""Distinct visitors per page: exact, approximate, and from stored sketches. ``views`` has ``page_name, visitor``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    hll_sketch_estimate,
    hll_union_agg,
    timestamp_seconds,
)

from millrace.functions.sketches import DEFAULT_PRECISION, distinct_sketch
from millrace.functions.times import utc_date
from millrace.operators.dedup import latest_per_key
from millrace.operators.joins import lookup
from millrace.sinks.table import KeyedTable


def visitor_counts(views: DataFrame) -> DataFrame:
    """Return each page's exact number of distinct visitors."""
    return views.groupBy("page_name").agg(count_distinct("visitor").alias("n_visitors"))


def approx_visitor_counts(
    views: DataFrame, precision: int = DEFAULT_PRECISION
) -> DataFrame:
    """Estimate each page's distinct visitors using a HyperLogLog sketch with ``2 ** precision`` registers."""
    estimate = hll_sketch_estimate(distinct_sketch("visitor", precision))
    return views.groupBy("page_name").agg(estimate.alias("approx_visitors"))


def audience_by_profile(
    views: DataFrame, genders: DataFrame, ages: DataFrame
) -> DataFrame:
    """Count each page's distinct signed-in visitors by their latest known gender, with their mean latest known age."""
    profiles = _latest_known(genders, "gender").join(
        _latest_known(ages, "age"), "user_id", "full"
    )
    visitors = (
        views.select("page_name", col("visitor").try_cast("bigint").alias("user_id"))
        .dropna()
        .distinct()
    )
    return (
        lookup(visitors, profiles, ["user_id"])
        .groupBy("page_name", "gender")
        .agg(count("*").alias("n_visitors"), avg("age").alias("mean_age"))
    )


class VisitorSketches:
    """Stored HyperLogLog sketches of visitors per page and day, which can be merged to cover longer periods."""

    def __init__(
        self, spark: SparkSession, path: str, precision: int = DEFAULT_PRECISION
    ):
        self.precision = precision
        self.table = KeyedTable(
            spark, path, ["page_name", "view_day"], merge=_merge_sketches
        )

    def add(self, views: DataFrame) -> None:
        """Upsert views into the daily sketches by the UTC date of ``view_second``. This is idempotent."""
        day = utc_date(timestamp_seconds("view_second")).alias("view_day")
        sketch = distinct_sketch("visitor", self.precision).alias("sketch")
        self.table.upsert(views.groupBy("page_name", day).agg(sketch))

    def rollup(self) -> DataFrame:
        """Estimate the visitors per page and day, per page (null day), per day (null page) and overall."""
        estimate = hll_sketch_estimate(hll_union_agg("sketch"))
        return (
            self.table.read()
            .cube(*self.table.keys)
            .agg(estimate.alias("approx_visitors"))
        )


def _merge_sketches(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(hll_union_agg("sketch").alias("sketch"))


def _latest_known(updates: DataFrame, value_col: str) -> DataFrame:
    non_null_updates = updates.select("user_id", value_col, "arrived_at").dropna()
    return latest_per_key(
        non_null_updates, ["user_id"], ["arrived_at", value_col]
    ).drop("arrived_at")
