"""Per-key counts and their changes across batches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    nullif,
    sequence,
)

from millrace.operators.joins import lookup
from millrace.operators.ordered import fixed_blocks, running_total
from millrace.session import get_shuffle_partitions

_BATCHES_PER_BLOCK = 1 << 16
_COPIES_PER_SLICE = 1 << 14


def count_by_key(rows: DataFrame, keys: Sequence[str], name: str = "n") -> DataFrame:
    """Count the rows per key."""
    return rows.groupBy(*keys).agg(count("*").alias(name))


def add_up(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum every non-key column per key, preserving column names."""
    return rows.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in rows.columns if name not in keys)
    )


def subtract_counts(counts: DataFrame, decrements: DataFrame, key: str) -> DataFrame:
    """Subtract the counts ``n`` in ``decrements``, which may have multiple rows per key, from ``counts``."""
    return add_up(
        counts.select(key, "n").union(decrements.select(key, -col("n"))), [key]
    )


def running_total_by_batch(batches: DataFrame, value: Column, name: str) -> DataFrame:
    """Add ``name``, the inclusive running total of ``value``, to ``batches``, which has one row per ``txid``."""
    return running_total(
        batches, [], ["txid"], fixed_blocks("txid", _BATCHES_PER_BLOCK), value, name
    )


def explode_with_running_count(counts: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, with a ``running_count`` that starts at ``earlier`` + 1.

    Rows with very many copies are first split into slices, so the explode is distributed over many tasks.
    """
    copies, offset = col("copies"), col("_offset")
    slices = counts.filter(copies > _COPIES_PER_SLICE).withColumn(
        "_offset", explode(sequence(lit(0), copies - 1, lit(_COPIES_PER_SLICE)))
    )
    slices = slices.repartition(
        get_shuffle_partitions(counts.sparkSession), *slices.columns
    ).withColumns(
        {
            "earlier": col("earlier") + offset,
            "copies": least(copies - offset, lit(_COPIES_PER_SLICE)),
        }
    )
    all_slices = counts.filter(copies <= _COPIES_PER_SLICE).unionByName(
        slices.drop("_offset")
    )
    running_counts = sequence(col("earlier") + 1, col("earlier") + copies)
    return all_slices.withColumn("running_count", explode(running_counts)).drop(
        "earlier", "copies"
    )


def cumulative_count_changes(
    batch_counts: DataFrame, key: str, initial_counts: DataFrame | None = None
) -> DataFrame:
    """Convert counts ``n`` per ``(txid, key)`` to cumulative counts, with ``prev_n``, which is null for a new key.

    ``initial_counts`` holds each key's count ``n`` before these batches. Even a hot key has only one row per batch.
    """
    totals = batch_counts.withColumn(
        "total", F.sum("n").over(Window.partitionBy(key).orderBy("txid"))
    )
    total = col("total")
    if initial_counts is not None:
        totals = lookup(
            totals, initial_counts.select(key, col("n").alias("start")), [key]
        )
        total += coalesce("start", lit(0))
    return totals.select(
        "txid", key, total.alias("n"), nullif(total - col("n"), lit(0)).alias("prev_n")
    )
