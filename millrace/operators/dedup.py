"""Deduplication by key. Duplicates are reduced within each task first to limit shuffle skew from hot keys."""

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc,
    col,
    current_timestamp,
    desc,
    max_by,
    min_by,
    row_number,
    struct,
    xxhash64,
)

from millrace.functions.text import fingerprint


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], hashed: bool = False
) -> DataFrame:
    """Return the first row per key by the ``order`` columns. Supports batch and streaming (update mode) input.

    Set ``hashed`` if the first key is already a hash. Batch output is then partitioned and sorted by the keys alone,
    so a downstream join on them does not shuffle it again.
    """
    return _deduplicate_by_key(rows, keys, order, last=False, hashed=hashed)


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key by the ``order`` columns. Supports batch and streaming (update mode) input."""
    return _deduplicate_by_key(rows, keys, order, last=True)


def deduplicate_stream(
    stream: DataFrame,
    identity: Sequence[str] | None = None,
    remember: str | None = None,
) -> DataFrame:
    """Drop duplicate rows from a stream, however late they arrive. State takes 32 bytes per distinct row.

    If a subset of columns determines the rest, pass it as ``identity``. Nested columns are not supported.

    Set ``remember`` to a TTL such as "2 days" to bound the state: that long after a row is processed, its state may be
    evicted and a duplicate emitted. The TTL uses processing time rather than event time, so no row is dropped as late.

    Spark's streaming deduplication shuffles all duplicates of a row to one task, so each Arrow batch is deduplicated
    before the shuffle.
    """
    locally_deduped = stream.mapInArrow(_distinct_within_batches, stream.schema)
    fingerprinted = locally_deduped.withColumn(
        "_fingerprint", fingerprint(stream, identity or stream.columns)
    )
    if remember is None:
        return fingerprinted.dropDuplicates(["_fingerprint"]).select(stream.columns)
    watermarked = fingerprinted.withColumn(
        "_processed_at", current_timestamp()
    ).withWatermark("_processed_at", remember)
    return watermarked.dropDuplicatesWithinWatermark(["_fingerprint"]).select(
        stream.columns
    )


def _deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    last: bool,
    hashed: bool = False,
) -> DataFrame:
    if rows.isStreaming:
        agg_func = max_by if last else min_by
        deduped = rows.groupBy(*keys).agg(
            agg_func(struct(*rows.drop(*keys).columns), struct(*order)).alias("_picked")
        )
        return deduped.select(*keys, "_picked.*").select(rows.columns)
    # Spark optimizes the row_number filter into a per-key limit that each task applies before the shuffle. This
    # requires a sort, which a leading hash column keeps fast for any key type.
    partition_cols = keys if hashed else [xxhash64(*keys), *keys]
    window = Window.partitionBy(*partition_cols).orderBy(
        *map(desc if last else asc, order)
    )
    return (
        rows.withColumn("_number", row_number().over(window))
        .filter(col("_number") == 1)
        .drop("_number")
    )


def _distinct_within_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.schema.names, use_threads=False
        ).aggregate([]).to_batches()
