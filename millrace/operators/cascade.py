"""Compute how far links propagate through the follower graph if every follower reposts them.

This is a breadth-first search over all links at once. Links are grouped into *bands* of 64, and an account has one row
per band, with a bitmask (``bits``) of the links that reach it. Its followers are therefore expanded once per 64 links.
"""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    call_function,
    col,
    explode,
    getbit,
    lit,
    sequence,
)

from millrace.functions.times import floor_div
from millrace.operators.ordered import with_sequential_ids
from millrace.scratch import materialize, create_scratch_folder
from millrace.sinks.table import Table

_LINKS_PER_BITMASK = 64


def compute_hop_distances(
    posts: DataFrame, follower_lists: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``keys, account, hops``: each account's distance from the nearest ``poster`` of each link (``keys``).

    Depth is unbounded. Each hop expands only the previous frontier and is appended to a table in the shared scratch
    folder, so query plans stay small and losing an executor recomputes at most one hop.
    """
    spark = posts.sparkSession
    posters = materialize(posts.select(*keys, "poster").dropna(), "posters")
    links = materialize(
        with_sequential_ids(posters.select(*keys).distinct(), "link"), "links"
    )
    visited = Table(spark, create_scratch_folder(spark, "cascade"))
    next_frontier = _pack_link_bits(
        posters.join(links, list(keys)).select("link", col("poster").alias("account"))
    )
    for hops in count():
        frontier = visited.append(next_frontier.withColumn("hops", lit(hops)))
        if frontier.isEmpty():
            break
        next_frontier = _expand_frontier(frontier, visited.read(), follower_lists)
    return (
        _unpack_link_bits(visited.read(), links.count())
        .join(links, "link")
        .select(*keys, "account", "hops")
    )


def _pack_link_bits(accounts: DataFrame) -> DataFrame:
    """Pack ``link, account`` rows into ``band, account, bits`` bitmask rows."""
    bit = call_function(
        "shiftleft",
        lit(1).cast("bigint"),
        (col("link") % _LINKS_PER_BITMASK).cast("int"),
    )
    return accounts.groupBy(
        floor_div("link", _LINKS_PER_BITMASK).alias("band"), "account"
    ).agg(bit_or(bit).alias("bits"))


def _unpack_link_bits(accounts: DataFrame, n_links: int) -> DataFrame:
    """Explode each row into one row per ``link`` set in its ``bits``."""
    positions = accounts.withColumn(
        "position", explode(sequence(lit(0), lit(min(n_links, _LINKS_PER_BITMASK - 1))))
    )
    link = col("band") * _LINKS_PER_BITMASK + col("position")
    return positions.filter(getbit("bits", "position") == 1).withColumn("link", link)


def _expand_frontier(
    frontier: DataFrame, visited: DataFrame, follower_lists: DataFrame
) -> DataFrame:
    """Propagate the bits of ``frontier`` to its followers, excluding bits they already have in ``visited``."""
    candidates = follower_lists.join(frontier, "account").select(
        "band", explode("followers").alias("account"), "bits"
    )
    visited_bits = visited.select(
        "band", "account", lit(0).alias("bits"), col("bits").alias("known")
    )
    combined = candidates.dropna().withColumn("known", lit(0)).unionByName(visited_bits)
    new_bits = bit_or("bits").bitwiseAND(bitwise_not(bit_or("known")))
    return (
        combined.groupBy("band", "account")
        .agg(new_bits.alias("bits"))
        .filter(col("bits") != 0)
    )
