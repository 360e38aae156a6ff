"""Connected components using the large-star/small-star algorithm (Kiveris et al. 2014)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from millrace.scratch import materialize, temporary_results

EDGE_SCHEMA = "node bigint, root bigint"


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component, given edges from a ``node`` to a smaller ``root``.

    The smallest node of a component has no output row. Neighbourhoods are only min-aggregated or joined, so no task
    holds a whole one in memory. Each iteration is materialized. A chain of n nodes takes about log n iterations.
    """
    edges = materialize(_contract_edges(edges), "links")
    while not _is_star_forest(edges):
        with temporary_results(edges.sparkSession):
            edges = materialize(
                _contract_edges(_small_star(_large_star(edges))),
                "links",
                outlive_block=True,
            )
    return edges


def local_components(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Compute connected components in memory, mapping each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.stack([left, right]), return_inverse=True)
    parent = np.arange(len(nodes))
    while (is_unmerged := endpoints[0] != endpoints[1]).any():
        endpoints = endpoints[:, is_unmerged]
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parent != (grandparent := parent[parent])).any():
            parent = grandparent
        endpoints = parent[endpoints]
    is_child = parent != np.arange(len(nodes))
    return pa.record_batch(
        [nodes[is_child], nodes[parent[is_child]]], names=["node", "root"]
    )


def _contract_edges(edges: DataFrame) -> DataFrame:
    def contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            local_components(batch["node"].to_numpy(), batch["root"].to_numpy())
            for batch in batches
        )

    return (
        edges.select("node", "root")
        .distinct()
        .mapInArrow(contract_batches, EDGE_SCHEMA)
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    """Return each node's smallest neighbour, materialized so that Spark's skew join optimization can apply."""
    return materialize(
        edges.groupBy("node").agg(F.min("root").alias("lowest")), "lowest"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    joined = edges.join(
        _min_neighbours(edges).withColumnRenamed("node", "root"), "root", "left"
    )
    return materialize(
        joined.select("node", coalesce("lowest", "root").alias("root")), "links"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return edges.join(_min_neighbours(edges), "node").select(
        source_node.alias("node"), col("lowest").alias("root")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree one."""
    endpoints = edges.select("node", lit(True).alias("is_child")).union(
        edges.select("root", lit(False))
    )
    per_node = endpoints.groupBy("node").agg(
        (F.max("is_child") & (count("*") > 1)).alias("is_inner")
    )
    return per_node.filter("is_inner").isEmpty()
