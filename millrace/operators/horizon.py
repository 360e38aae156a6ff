"""Deduplication with a time to live (TTL): each kept row suppresses its duplicates for a fixed period."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_except,
    col,
    collect_list,
    concat,
    element_at,
    get,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    unix_micros,
    when,
    xxhash64,
)

from millrace.arguments import require_at_least
from millrace.functions.text import fingerprint
from millrace.functions.times import MICROS_PER_SECOND
from millrace.operators.chains import apply_by_key_size, traverse_chains, number_rows
from millrace.scratch import materialize
from millrace.session import get_shuffle_partitions

MAX_GROUP_ROWS = 100_000


def mark_first_within_ttl(
    rows: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tiebreakers: Sequence[str],
    ttl_seconds: int,
    max_group_rows: int = MAX_GROUP_ROWS,
    largest: int | None = None,
) -> DataFrame:
    """Add ``kept``: true for a key's first row and for any row more than ``ttl_seconds`` after its last kept row.

    Suppressed rows do not extend the TTL. ``time_col`` and ``tiebreakers`` define the sort order and together must
    uniquely identify a row. Hot keys with more than ``max_group_rows`` rows are split across tasks, with the same
    result. Passing ``largest``, the estimated row count of the largest key, can skip hot key detection; it never
    changes the result.
    """
    require_at_least(0, seconds=ttl_seconds)
    ttl_micros = ttl_seconds * MICROS_PER_SECOND
    row_struct = struct(
        unix_micros(time_col).alias("_at"),
        *tiebreakers,
        *rows.drop(*keys, *tiebreakers).columns,
    )
    keyed_rows = rows.select(*keys, row_struct.alias("row"))
    mark_small_keys = partial(_by_fold, keys, ttl_micros)
    mark_hot_keys = partial(_by_links, keys, ttl_micros)
    marked = apply_by_key_size(
        keyed_rows, keys, max_group_rows, mark_small_keys, mark_hot_keys, largest
    )
    return marked.select(*keys, "row.*", "kept").select(*rows.columns, "kept")


def _by_fold(keys: Sequence[str], horizon: int, copies: DataFrame) -> DataFrame:
    """Mark kept rows by collecting each key's rows into a sorted array and folding over its indexes."""
    indexes = sequence(lit(0), size("rows") - 1)

    def append_if_past_ttl(acc: Column, index: Column) -> Column:
        elapsed_micros = (
            get("rows", index)["_at"] - get("rows", element_at(acc, -1))["_at"]
        )
        return when(elapsed_micros > horizon, array_append(acc, index)).otherwise(acc)

    def mark_rows(row_indexes: Column | str, is_kept: bool) -> Column:
        return transform(
            row_indexes,
            lambda i: struct(get("rows", i).alias("row"), lit(is_kept).alias("kept")),
        )

    # The collect_list aggregation sorts by the grouping columns; a leading numeric hash sorts much faster than a string.
    groups = copies.groupBy(xxhash64(*keys), *keys).agg(
        sort_array(collect_list("row")).alias("rows")
    )
    groups = groups.withColumn(
        "chosen", aggregate(indexes, array(lit(0)), append_if_past_ttl)
    )
    marked = concat(
        mark_rows("chosen", True), mark_rows(array_except(indexes, "chosen"), False)
    )
    return groups.select(*keys, inline(marked))


def _by_links(keys: Sequence[str], horizon: int, copies: DataFrame) -> DataFrame:
    """Link the first row of each timestamp to the first row past its TTL, and mark the rows on that chain as kept."""
    copies = copies.withColumn("_chain", fingerprint(copies, keys))
    first_rows = materialize(
        copies.groupBy("row._at", "_chain").agg(F.min("row").alias("row")),
        "first-copies",
    )
    links = number_rows(
        first_rows.withColumn("row", struct("_at")), ["_chain"], horizon
    )
    chain = traverse_chains(
        links.withColumnRenamed("beyond", "target"), ["_chain"]
    ).select("_chain", "row._at")
    retained_rows = first_rows.join(chain, ["_at", "_chain"]).select(
        "_chain", "row", lit(True).alias("kept")
    )
    # Set the partition count explicitly: duplicates compress so well that sizing by bytes would yield too few tasks.
    repartitioned = copies.repartition(
        get_shuffle_partitions(copies.sparkSession), "_chain", "row"
    )
    return repartitioned.join(retained_rows, ["_chain", "row"], "left").select(
        *keys, "row", col("kept").isNotNull().alias("kept")
    )
