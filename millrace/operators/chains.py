"""Helpers for rules that process a key's rows sequentially, such as "keep a row, then ignore the next ten minutes".

A typical key is small enough to fold as a single array, but a hot key is not. Its rows are numbered instead, each row
points to the one that would be selected after it, and the resulting chain is traversed in parallel from the first row.

Input rows have key columns and a ``row`` struct that defines the sort order and starts with the integer time ``_at``.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, lit, xxhash64

from millrace.functions.times import floor_div
from millrace.operators.ordered import balanced_blocks, aggregate_preceding
from millrace.scratch import materialize

NODES_PER_STRETCH = 100_000

DataFrameTransform = Callable[[DataFrame], DataFrame]


def materialize_with_skew_estimate(
    rows: DataFrame, keys: Sequence[str], label: str
) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and, in the same pass, estimate the row count of the most frequent key, erring high.

    Each row gets a weight between -4 and 4 from the hash of its key. When summed, different keys cancel out to about
    the square root of their count, while rows of the same key accumulate. The estimate is the largest of four such
    absolute sums. It is too low with probability at most 1 in 256, and ten times too low at most 1 in 2.5 million.
    """
    sums = [F.abs(F.sum(xxhash64(lit(seed), *keys) / 2.0**61)) for seed in range(4)]
    observation = Observation()
    materialized = materialize(
        rows.observe(observation, greatest(*sums).alias("largest")), label
    )
    return materialized, round(observation.get["largest"] or 0)


def apply_by_key_size(
    rows: DataFrame,
    keys: Sequence[str],
    max_group_rows: int,
    small_fn: DataFrameTransform,
    hot_fn: DataFrameTransform,
    largest: int | None = None,
) -> DataFrame:
    """Apply ``hot_fn`` to keys with over ``max_group_rows`` rows and their hash collisions, ``small_fn`` to the rest.

    Finding hot keys takes a pass over ``rows``, which is skipped if the ``largest`` key's row count rules them out.
    """
    if largest is not None and largest <= max_group_rows:
        return small_fn(rows)
    key_hash = xxhash64(*keys)
    sizes = rows.groupBy(key_hash.alias("_hot")).count()
    hot_hashes = materialize(
        sizes.filter(col("count") > max_group_rows).select("_hot"), "hot-keys"
    )
    if hot_hashes.isEmpty():
        return small_fn(rows)
    is_hot = key_hash == col("_hot")
    hot_rows = materialize(rows.join(hot_hashes, is_hot, "left_semi"), "hot-rows")
    return small_fn(rows.join(hot_hashes, is_hot, "left_anti")).unionByName(
        hot_fn(hot_rows)
    )


def number_rows(rows: DataFrame, keys: Sequence[str], within: int) -> DataFrame:
    """Add ``node``, the 0-based row number within a key, and ``beyond``, the first node more than ``within`` later.

    Each row produces two events, its arrival and its deadline. Deadlines sort in the same order as their rows, so at
    a deadline, the count of preceding deadlines is ``node`` and the count of preceding arrivals is ``beyond``.
    """
    events = rows.select(*keys, "row", explode(lit([0, 1])).alias("is_deadline"))
    events = events.withColumn(
        "moment", col("row._at") + col("is_deadline") * lit(within).cast("bigint")
    )
    counts = {"node": (F.sum, "is_deadline"), "beyond": (F.sum, 1 - col("is_deadline"))}
    counted = aggregate_preceding(
        events,
        keys,
        ["moment", "is_deadline", "row"],
        balanced_blocks(events, "moment"),
        **counts,
    )
    return (
        counted.filter(col("is_deadline") == 1)
        .select(*keys, "row", "node", "beyond")
        .fillna(0, "node")
    )


def traverse_chains(links: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the rows of ``links`` that are reachable from each (non-null) key's ``node`` 0 by following ``target``.

    Nodes are distinct integers. A target is greater than its node, and a chain ends at a target that is not a node.
    Nodes are partitioned into segments of bounded size (``stretch``). Exit targets are computed per segment, the much
    shorter chain between segments is traversed, and each segment is then traversed from its entry node.
    """
    node_key = [*keys, "node"]
    segment_key = [*keys, "stretch"]
    links = materialize(links, "links")
    edges = links.select(
        *node_key, "target", floor_div("node", NODES_PER_STRETCH).alias("stretch")
    )
    return links.join(
        _traverse_within_groups(_entries(edges, keys), edges, node_key, segment_key),
        node_key,
        "left_semi",
    )


def _entries(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the entry node of each segment that a chain visits."""
    node_key = [*keys, "node"]
    starts = edges.filter(col("node") == 0).select(node_key)
    if edges.filter(col("node") >= NODES_PER_STRETCH).isEmpty():
        return starts
    boundary_edges = edges.filter(
        floor_div("target", NODES_PER_STRETCH) > col("stretch")
    )
    candidate_entries = starts.union(boundary_edges.select(*keys, "target")).distinct()
    exits = (
        edges.groupBy(*keys, "stretch")
        .applyInArrow(_resolve_exit_targets, edges.schema)
        .drop("stretch")
    )
    segment_edges = materialize(
        exits.join(candidate_entries, node_key, "left_semi"), "leaps"
    )
    if segment_edges.count() <= NODES_PER_STRETCH:
        return _traverse_within_groups(starts, segment_edges, node_key, keys)
    return _traverse_by_pointer_doubling(starts, segment_edges, keys)


def _traverse_within_groups(
    entries: DataFrame, links: DataFrame, node: list[str], group_key: Sequence[str]
) -> DataFrame:
    """Return the nodes reachable from ``entries`` without leaving their group. Each group must be small."""
    marked = links.join(entries.withColumn("entered", lit(True)), node, "left").fillna(
        False, "entered"
    )
    return (
        marked.groupBy(*group_key)
        .applyInArrow(_filter_reachable, marked.schema)
        .select(node)
    )


def _traverse_by_pointer_doubling(
    visited: DataFrame, links: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Traverse chains of any length. Each pass doubles both a chain's visited prefix and the distance a link spans."""
    node_key = [*keys, "node"]
    while True:
        new_nodes = materialize(
            visited.join(links, node_key).select(*keys, col("target").alias("node")),
            "chain",
        )
        if new_nodes.isEmpty():
            return visited
        visited = visited.union(new_nodes)
        next_hops = links.select(
            *keys, col("node").alias("target"), col("target").alias("onward")
        )
        doubled = links.join(next_hops, [*keys, "target"]).select(
            *node_key, col("onward").alias("target")
        )
        links = materialize(doubled, "links")


def _iter_jump_tables(links: pa.Table) -> Iterator[np.ndarray]:
    """Yield the row index that each of the sorted rows reaches in 1, 2, 4, ... steps, until a fixed point."""
    nodes = links["node"].to_numpy()
    targets = links["target"].to_numpy()
    target_indices = np.searchsorted(nodes, targets)
    jump = np.where(
        nodes.take(target_indices, mode="clip") == targets,
        target_indices,
        np.arange(len(nodes)),
    )
    yield jump
    while not np.array_equal(doubled := jump[jump], jump):
        yield (jump := doubled)


def _resolve_exit_targets(links: pa.Table) -> pa.Table:
    """Replace each target with the first target along its chain that is outside the table."""
    links = links.sort_by("node")
    *_, last_jump = _iter_jump_tables(links)
    return links.drop_columns("target").append_column(
        "target", links["target"].take(last_jump)
    )


def _filter_reachable(links: pa.Table) -> pa.Table:
    """Keep the rows flagged as ``entered`` and all rows reachable from them."""
    links = links.sort_by("node")
    is_reachable = links["entered"].to_numpy().copy()
    for jump in _iter_jump_tables(links):
        is_reachable[jump[is_reachable]] = True
    return links.filter(is_reachable)
