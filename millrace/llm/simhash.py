"""Near-duplicate detection with SimHash (Charikar 2002) and an exact, tiled Hamming distance search.

Distinct fingerprints are grouped into tiles by popcount. Tile pairs are compared with XOR and popcount in NumPy. Pairs
whose popcounts differ by more than the radius cannot contain a match and are skipped.
"""

import math
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    get,
    greatest,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from millrace.arguments import require_at_least
from millrace.llm.batches import slice_by_size, values_and_offsets
from millrace.llm.columns import (
    document_key,
    let,
    pack_columns,
    unpack_columns,
    with_fields,
    words,
)
from millrace.llm.components import EDGE_SCHEMA, connected_components, local_components
from millrace.llm.joins import broadcast_if_small
from millrace.scratch import materialize, temporary_results
from millrace.session import get_shuffle_partitions

# Number of pairs compared at once, sized so that the XOR results fit in the CPU cache.
_PAIRS_PER_STRIP = 1 << 16


def with_simhash(
    docs: DataFrame, shingle_words: int = 3, text_column: str = "text"
) -> DataFrame:
    """Add a ``fingerprint`` column holding the 64-bit SimHash of the full text as a signed integer.

    A bit is set if it is set in more than half of the XXH64 shingle hashes (seed 42), including duplicates. ASCII
    letters are lowercased first. Text shorter than ``shingle_words`` forms one shingle; null or blank text gets 0.
    """
    require_at_least(1, shingle_words=shingle_words)

    def hash_shingles(all_words: Column) -> Column:
        def hash_shingle(i: Column) -> Column:
            return xxhash64(
                concat_ws(
                    " ",
                    *(get(all_words, i + offset) for offset in range(shingle_words)),
                )
            )

        starts = sequence(lit(0), greatest(size(all_words) - shingle_words, lit(0)))
        return when(size(all_words) > 0, transform(starts, hash_shingle)).otherwise(
            array(lit(0))
        )

    hashes = let(
        words(translate(text_column, ascii_uppercase, ascii_lowercase)), hash_shingles
    )
    hashed = with_fields(docs, struct(hashes.alias("fingerprint")))
    return hashed.withColumn(
        "fingerprint", arrow_udf(_majority_bits, "bigint")("fingerprint")
    )


def near_duplicate_groups(
    docs: DataFrame,
    *,
    radius: int = 3,
    shingle_words: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Fingerprints within Hamming distance ``radius`` are grouped transitively. Null and blank texts are matched like any
    other. Rows with duplicate ids are fingerprinted independently. ``component_id`` is null only if every id in the
    component is null.
    """
    with temporary_results(docs.sparkSession):
        members = _assign_components(
            docs, radius, shingle_words, id_column, text_column
        )
    min_ids = materialize(
        members.groupBy("root").agg(F.min("doc.id").alias("component_id")),
        "smallest-ids",
    )
    return members.join(min_ids, "root").select(
        col("doc.id").alias(id_column), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    radius: int = 3,
    shingle_words: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each of the ``near_duplicate_groups``, breaking ties by smallest text hash.

    Only the keys of dropped or duplicated rows are joined back, which avoids shuffling the text when that set is small.
    """
    with temporary_results(docs.sparkSession):
        members = _assign_components(
            docs, radius, shingle_words, id_column, text_column
        )
    dup_keys = _find_duplicate_doc_keys(members)
    rows = pack_columns(docs, doc=document_key(id_column, text_column))
    unique_rows = rows.join(
        broadcast_if_small(dup_keys.select("doc"), "set-aside"), "doc", "left_anti"
    )
    dup_rows = rows.join(
        broadcast_if_small(dup_keys.filter("stays").select("doc"), "repeated-keepers"),
        "doc",
        "left_semi",
    )
    # Spark prunes duplicates within each task before this shuffle.
    row_number = F.row_number().over(
        Window.partitionBy("doc").orderBy(xxhash64(col("row").cast("string")))
    )
    deduplicated = dup_rows.withColumn("copy", row_number).filter(col("copy") == 1)
    return unpack_columns(
        unique_rows.select("row").union(deduplicated.select("row")), {}
    )


def hamming_edges(
    fingerprints: DataFrame,
    radius: int,
    *,
    tile_rows: int = 8192,
    group_rows: int = 1 << 14,
) -> DataFrame:
    """Return edges (``node``, ``root``) connecting exactly the distinct values transitively within ``radius`` bits.

    Comparison within a group of tiles is quadratic, so fingerprints are first bucketed into groups of at most about
    twice ``group_rows``, once for each of radius + 1 disjoint bit bands. Two fingerprints within the radius must match
    on at least one band, so neither banding nor ``tile_rows`` affects the connected components.
    """
    require_at_least(0, radius=radius)
    require_at_least(1, tile_rows=tile_rows, group_rows=group_rows)
    spark = fingerprints.sparkSession
    fingerprint = col("fingerprint")
    bands = _band_keys(fingerprint, radius, fingerprints.count() / group_rows)
    keys = ["group", "ones"]
    banded = fingerprints.select(
        fingerprint, explode(bands).alias("group"), bit_count(fingerprint).alias("ones")
    )
    tile_counts = materialize(
        banded.groupBy(keys).agg(ceil(count("*") / tile_rows).alias("n_tiles")),
        "tile-counts",
    )
    banded = banded.join(tile_counts, keys).withColumn(
        "tile", pmod(xxhash64(fingerprint), "n_tiles")
    )
    tiles = materialize(
        banded.groupBy(*keys, "tile").agg(collect_list(fingerprint).alias("values")),
        "tiles",
    )

    # Generate each tile pair once, with the lower popcount (then the lower tile index) on the left.
    left = tiles.toDF("group", "own_ones", "own_tile", "own_values")
    left = left.withColumn(
        "ones", explode(sequence("own_ones", col("own_ones") + radius))
    ).join(tile_counts, keys)
    first_tile = when(col("ones") == col("own_ones"), col("own_tile")).otherwise(0)
    left = left.withColumn("tile", explode(sequence(first_tile, col("n_tiles") - 1)))
    # Tiles are small but expensive to compare, so Spark must not coalesce these partitions based on size.
    pairs = left.repartition(get_shuffle_partitions(spark), *keys, "tile").join(
        tiles, [*keys, "tile"]
    )
    return pairs.select("own_values", "values").mapInArrow(
        lambda batches: _compare_tiles(batches, radius), EDGE_SCHEMA
    )


def _assign_components(
    docs: DataFrame, radius: int, shingle_words: int, id_column: str, text_column: str
) -> DataFrame:
    """Return each row's ``doc`` key, ``fingerprint`` and ``root``, the minimum fingerprint in its component."""
    texts = docs.select(
        document_key(id_column, text_column).alias("doc"),
        col(text_column).alias("text"),
    )
    hashed = materialize(
        with_simhash(texts, shingle_words).drop("text"), "fingerprints"
    )
    fingerprints = materialize(
        hashed.select("fingerprint").distinct(), "distinct-fingerprints"
    )
    roots = connected_components(hamming_edges(fingerprints, radius)).withColumnRenamed(
        "node", "fingerprint"
    )
    members = hashed.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    return materialize(members, "near-duplicates", outlive_block=True)


def _find_duplicate_doc_keys(members: DataFrame) -> DataFrame:
    """Return the ``doc`` keys to drop, plus retained keys that have multiple rows (flagged by ``stays``)."""
    groups = members.groupBy("root").agg(
        F.min("doc").alias("keeper"), count("*").alias("n_rows")
    )
    duplicates = members.join(
        materialize(groups.filter("n_rows > 1"), "keepers"), "root"
    )
    key_counts = duplicates.groupBy(
        "doc", (col("doc") == col("keeper")).alias("stays")
    ).count()
    return materialize(
        key_counts.filter(~col("stays") | (col("count") > 1)).drop("count"),
        "exceptions",
    )


def _band_keys(fingerprint: Column, radius: int, target_groups: float) -> Column:
    """Return a fingerprint's group key for each band, or one shared key if the radius makes the bands too narrow."""
    band_width = 64 // (radius + 1)
    min_bits = (radius + 1).bit_length()
    if band_width < min_bits:
        return array(lit(0))
    bits = min(band_width, 32, max(min_bits, int(math.log2(max(target_groups, 1)))))
    bands = [
        shiftrightunsigned(fingerprint, i * band_width).bitwiseAND((1 << bits) - 1)
        for i in range(radius + 1)
    ]
    return array(*(band + (i << bits) for i, band in enumerate(bands)))


def _majority_bits(hashes: pa.Array) -> pa.Array:
    """Return the bitwise strict majority of each list of hashes. Lists must be non-empty."""
    majority = np.zeros((len(hashes), 64), bool)
    for rows in slice_by_size(values_and_offsets(hashes)[1], 1 << 16):
        values, offsets = values_and_offsets(hashes[rows])
        # Each sum counts two bit positions at once, one in each 32-bit half.
        for bit in range(32):
            bit_counts = np.add.reduceat((values >> bit) & 0x1_0000_0001, offsets[:-1])
            majority[rows, bit] = 2 * (bit_counts & 0xFFFF_FFFF) > np.diff(offsets)
            majority[rows, bit + 32] = 2 * (bit_counts >> 32) > np.diff(offsets)
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield at most one edge per fingerprint for each tile pair, regardless of the number of matches."""
    for batch in batches:
        for tiles in zip(*batch.columns):
            left, right = (tile.values.to_numpy().view(np.uint64) for tile in tiles)
            strip_rows = max(_PAIRS_PER_STRIP // len(right), 1)
            matches = [
                np.flatnonzero(
                    np.bitwise_count(left[i : i + strip_rows, None] ^ right) <= radius
                )
                + i * len(right)
                for i in range(0, len(left), strip_rows)
            ]
            left_indices, right_indices = np.divmod(np.concatenate(matches), len(right))
            yield local_components(
                left[left_indices].view(np.int64), right[right_indices].view(np.int64)
            )
