"""Skew-resistant running aggregates and as-of lookups.

A window partitioned by key sorts all of a key's rows in one task. These operators split the sort order into blocks
instead. Each (key, block) is scanned independently and combined with the totals of the key's few preceding blocks.
"""

import json
from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    floor,
    from_json,
    get,
    greatest,
    lag,
    least,
    lit,
    min_by,
    rand,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from millrace.arguments import require_at_least
from millrace.functions.times import floor_div
from millrace.scratch import materialize
from millrace.session import get_shuffle_partitions

_BLOCKS_PER_TASK = 16
_MAX_BLOCKS = 32_768
_HASH_BLOCK_BITS = 12

# An aggregate function (``F.sum``, ``F.min`` or ``F.max``) and its input column.
Measure = tuple[Callable[[Column | str], Column], Column | str]

# How to merge two partial results of each aggregate, either of which may be null.
_MERGE_FUNCTIONS = {
    F.sum: lambda a, b: coalesce(a + b, a, b),
    F.min: least,
    F.max: greatest,
}


def fixed_blocks(order: Column | str, width: int) -> Column:
    """Return a block number for every ``width`` values of ``order``, an integer that is unique within each key."""
    return _as_non_nullable(floor_div(order, width))


def balanced_blocks(
    rows: DataFrame, *order: Column | str, only_hot: Sequence[str] = ()
) -> Column:
    """Return a block number, non-decreasing in the integer ``order`` values, that splits ``rows`` roughly evenly.

    Boundaries come from a random sample of a few rows per shuffle task, so dense ranges get more blocks. They affect
    only how work is distributed, and are embedded as literals so that a retried task computes the same blocks.

    If key columns are passed as ``only_hot``, the block is null for keys with less than half a task's share of rows.
    """
    values = [
        (col(value) if isinstance(value, str) else value).cast("bigint")
        for value in order
    ]
    key_hash = xxhash64(*only_hot) if only_hot else lit(0)
    n_boundaries = min(
        _BLOCKS_PER_TASK * get_shuffle_partitions(rows.sparkSession), _MAX_BLOCKS
    )
    sample = _sample_rows(rows, [key_hash, *values], n_boundaries)
    if not only_hot:
        return _bisect_right(values, [row[1:] for row in sample])
    hot_keys = {
        key
        for key, n in Counter(row[0] for row in sample).items()
        if n >= _BLOCKS_PER_TASK // 2
    }
    return when(
        key_hash.isin(hot_keys),
        _bisect_right(values, [row[1:] for row in sample if row[0] in hot_keys]),
    )


def _sample_rows(
    rows: DataFrame, columns: Sequence[Column], n: int
) -> list[tuple[int, ...]]:
    """Sample ``columns`` from at most ``n`` rows in one pass, by picking one row from each of ``n`` random buckets."""
    bucket = floor(rand(1) * n).alias("lottery")
    priority = rand(1 << 32).alias("lot")
    bucketed = rows.select(
        bucket,
        priority,
        *(column.alias(f"number_{i}") for i, column in enumerate(columns)),
    )
    sampled_values = (min_by(name, "lot") for name in bucketed.columns[2:])
    return [
        row[1:] for row in bucketed.groupBy("lottery").agg(*sampled_values).collect()
    ]


def _bisect_right(
    values: Sequence[Column], boundaries: Sequence[tuple[int, ...]]
) -> Column:
    """Count the distinct ``boundaries`` that are less than or equal to ``values``, using binary search."""
    boundaries = sorted(set(boundaries))
    if not boundaries:
        return lit(0)
    # One literal array per order column. Encoding it as JSON takes a single JVM call, even for a long array.
    boundary_arrays = [
        from_json(lit(json.dumps(column_values)), "array<bigint>")
        for column_values in zip(*boundaries)
    ]

    def bisect_step(block: Column, stride: Column) -> Column:
        is_at_or_after = lit(True)
        for value, boundary_array in zip(reversed(values), reversed(boundary_arrays)):
            boundary = get(boundary_array, block + stride - 1)
            is_at_or_after = when(value == boundary, is_at_or_after).otherwise(
                value > boundary
            )
        return when(is_at_or_after, block + stride).otherwise(block)

    strides = lit([1 << bit for bit in reversed(range(len(boundaries).bit_length()))])
    return _as_non_nullable(aggregate(strides, lit(0), bisect_step))


def _as_non_nullable(block: Column) -> Column:
    """Make ``block`` non-nullable so Spark can optimize away the null check in ``aggregate_preceding``.

    That check would otherwise recompute both the block and the input.
    """
    return coalesce(block, lit(0))


def aggregate_preceding(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    block: Column,
    **measures: Measure,
) -> DataFrame:
    """Add each measure, aggregated over the key's preceding rows in ``order``; null for the first row.

    ``block`` must be non-decreasing in ``order``. Use ``fixed_blocks`` or ``balanced_blocks``. A key that is small
    enough for one task may have a null block in all its rows.
    """
    # Wrapping the keys in a struct makes the join null-safe. The hash only speeds up sorting.
    block_keys = ["_hash", "_cell"]
    rows = rows.withColumn("_cell", struct(*keys, block.alias("_block"))).withColumn(
        "_hash", xxhash64("_cell")
    )
    frame = (Window.unboundedPreceding, -1)
    group_key = col("_cell").withField("_block", lit(0))
    preceding_blocks = (
        Window.partitionBy(xxhash64(group_key), group_key)
        .orderBy("_cell._block")
        .rowsBetween(*frame)
    )
    preceding_rows = Window.partitionBy(block_keys).orderBy(*order).rowsBetween(*frame)

    block_rows = rows.filter(col("_cell._block").isNotNull())
    totals = block_rows.groupBy(block_keys).agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in measures.items())
    )
    prefix_aggs = [
        agg_fn(name).over(preceding_blocks).alias(name)
        for name, (agg_fn, _) in measures.items()
    ]
    prefix_totals = totals.select(*block_keys, struct(*prefix_aggs).alias("_carried"))
    results = {
        name: _MERGE_FUNCTIONS[agg_fn](
            col("_carried")[name], agg_fn(value).over(preceding_rows)
        )
        for name, (agg_fn, value) in measures.items()
    }
    return (
        rows.join(prefix_totals, block_keys, "left")
        .withColumns(results)
        .drop(*block_keys, "_carried")
    )


def running_total(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    block: Column,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the cumulative sum of ``value`` per key, including the current row."""
    summed = aggregate_preceding(rows, keys, order, block, _before=(F.sum, value))
    return summed.withColumn(output_col, coalesce("_before", lit(0)) + value).drop(
        "_before"
    )


def with_sequential_ids(
    rows: DataFrame, id_col: str, per: Sequence[str] = ()
) -> DataFrame:
    """Add ``id_col``, consecutive IDs from 0 for distinct ``rows``, overall or ``per`` group, in arbitrary order."""
    block = shiftrightunsigned(F.hash(*rows.columns), 32 - _HASH_BLOCK_BITS)
    return aggregate_preceding(
        rows, per, rows.columns, block, **{id_col: (F.sum, lit(1))}
    ).fillna(0, id_col)


def aggregate_as_of(
    probes: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    time_col: str,
    **measures: Measure,
) -> DataFrame:
    """Add to each probe row the measures over its key's facts at or before the probe's integer ``time_col``.

    A measure is null if no fact matches. Probes and facts are unioned into one timeline and scanned once, which avoids
    a range join.
    """
    # Probes sort after facts with the same time. The hash lets probes that share a time be split across blocks.
    probes = probes.withColumn("_tie", shiftrightunsigned(xxhash64(*probes.columns), 1))
    facts = facts.withColumn("_tie", lit(-1))
    sort_cols = [*keys, time_col, "_tie"]
    block = balanced_blocks(
        probes.select(sort_cols).union(facts.select(sort_cols)),
        time_col,
        "_tie",
        only_hot=keys,
    )

    partial_aggs = [
        agg_fn(value).alias(name) for name, (agg_fn, value) in measures.items()
    ]
    timeline = probes.unionByName(
        facts.groupBy(*keys, time_col, "_tie").agg(*partial_aggs),
        allowMissingColumns=True,
    )
    running_measures = {name: (agg_fn, name) for name, (agg_fn, _) in measures.items()}
    aggregated = aggregate_preceding(
        timeline, keys, [time_col, "_tie"], block, **running_measures
    )
    return aggregated.filter(col("_tie") >= 0).drop("_tie")


def with_lag(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    value_col: str,
    places: int,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, which is ``value_col`` lagged by ``places`` rows per key; null if there is no such row.

    The lagged row may be in another block, so keys that are split into blocks use a self-join on row number.
    """
    require_at_least(1, places=places)
    key_window = Window.partitionBy(*keys).orderBy(*order)
    small_key_rows = rows.filter(block.isNull()).withColumn(
        output_col, lag(value_col, places).over(key_window)
    )
    numbered = running_total(
        rows.filter(block.isNotNull()), keys, order, block, lit(1), "_number"
    )
    numbered = materialize(numbered, "numbered-rows")
    join_key = struct(*keys, "_number").alias("_seat")
    shifted = numbered.withColumn("_number", col("_number") + places).select(
        join_key, col(value_col).alias(output_col)
    )
    return (
        numbered.select(*rows.columns, join_key)
        .join(shifted, "_seat", "left")
        .drop("_seat")
        .unionByName(small_key_rows)
    )
