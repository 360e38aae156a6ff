"""Top-n rankings by descending count. Ties are broken by ascending item, so the rank (``place``) is deterministic."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    collect_list,
    desc,
    explode,
    lead,
    lit,
    pmod,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from millrace.arguments import require_at_least
from millrace.functions.times import floor_div
from millrace.operators.dedup import latest_per_key
from millrace.session import get_shuffle_partitions

UPDATE_ORDER = ["reported_at", "update_id"]


def top_n(
    rows: DataFrame, n: int, count_col: str, item_col: str, per: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``n`` rows by ``count_col``, overall or ``per`` group, with a 1-based rank in ``place``.

    Each task selects its local top rows first, so only those reach the final ranking, regardless of group size.
    """
    require_at_least(1, n=n)
    order = [desc(count_col), asc(item_col)]
    value_cols = [name for name in rows.columns if name not in per]
    if not per:
        entry = struct(
            (-col(count_col)).alias("negated"),
            item_col,
            struct(*value_cols).alias("row"),
        )
        top_entries = (
            rows.orderBy(order)
            .limit(n)
            .agg(sort_array(collect_list(entry)).alias("entries"))
        )
        return top_entries.select(posexplode("entries")).select(
            (col("pos") + 1).alias("place"), "col.row.*"
        )

    def select_top_n(candidates: DataFrame, *group_keys: Column | str) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*group_keys).orderBy(order))
        return candidates.select(*per, rank.alias("place"), *value_cols).filter(
            col("place") <= n
        )

    if n > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        # Above this threshold Spark does not apply the group limit before the shuffle, so rank salted groups first.
        rows = select_top_n(
            rows,
            *per,
            pmod(xxhash64(item_col), lit(get_shuffle_partitions(rows.sparkSession)))
        )
    return select_top_n(rows, *per)


def valid_updates(updates: DataFrame) -> DataFrame:
    """Return the count updates that can be ranked: those with a non-null ``item`` and a non-negative ``item_count``."""
    return updates.filter(col("item").isNotNull() & (col("item_count") >= 0))


def invalid_updates(updates: DataFrame) -> DataFrame:
    """Return the updates that fail validation, with a ``reason``: ``no_item``, ``no_count`` or ``negative_count``."""
    reason = (
        when(col("item").isNull(), "no_item")
        .when(col("item_count").isNull(), "no_count")
        .when(col("item_count") < 0, "negative_count")
    )
    return updates.withColumn("reason", reason).dropna(subset="reason")


def merge_rankings(updates: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` items by latest reported count. Counts are not summed, and a count of 0 removes the item."""
    latest = latest_per_key(valid_updates(updates), ["item"], UPDATE_ORDER)
    return top_n(latest.filter(col("item_count") > 0), n, "item_count", "item")


def top_n_over_time(
    counts: DataFrame, n: int, count_col: str, item_col: str
) -> DataFrame:
    """Rank items at every integer ``tick`` in ``counts``. Counts are forward-filled, and 0 removes the item.

    ``counts`` has one row per item and tick. Repeating every item at every tick would be quadratic. Instead, as in a
    segment tree, each count's validity interval is split into aligned spans of 1, 2, 4, ... ticks, at most two of each
    size. An item in a tick's top ``n`` is also in the top ``n`` of its span covering that tick, so each span keeps only
    its top ``n`` and each tick ranks candidates from one span of each size. The cost is O(rows * log(ticks)).
    """
    require_at_least(1, n=n)
    min_tick, max_tick = counts.agg(F.min("tick"), F.max("tick")).fillna(0).first()
    max_level = (max_tick - min_tick).bit_length()
    counts = counts.withColumn("start", col("tick") - min_tick)

    next_start = lead("start", default=1 << max_level).over(
        Window.partitionBy(item_col).orderBy("start")
    )
    intervals = counts.withColumn("end", next_start).filter(col(count_col) > 0)
    sizes = explode(lit([1 << level for level in range(max_level + 1)]))

    size = col("size")
    low = floor_div(col("start") + size - 1, size)
    high = floor_div("end", size)
    # Spans in [low, high) are fully covered. Keep only the unpaired ends; the rest merge into spans of the next size.
    unpaired = array(when(low % 2 == 1, low), when(high % 2 == 1, high - 1))
    intervals_by_size = intervals.withColumn("size", sizes).filter(low < high)
    spans = intervals_by_size.select(
        "size", explode(unpaired).alias("span"), item_col, count_col
    )
    top_per_span = top_n(
        spans.dropna(subset="span"), n, count_col, item_col, per=["size", "span"]
    )

    ticks = counts.select("tick", "start").distinct().withColumn("size", sizes)
    candidates = ticks.withColumn("span", floor_div("start", size)).join(
        top_per_span, ["size", "span"]
    )
    return top_n(
        candidates.select("tick", item_col, count_col),
        n,
        count_col,
        item_col,
        per=["tick"],
    )
