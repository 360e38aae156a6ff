"""Null-safe joins and lookups by key. Null keys match each other, as they do in persisted state.

No join hints are used. Spark broadcasts a side whose measured size is small. Otherwise a null-safe join shuffles both
sides, even one that was just aggregated, which is the plan shape that adaptive query execution needs to split skewed
partitions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit


def lookup(rows: DataFrame, lookup_table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join ``rows`` to ``lookup_table``, which must have one row per key. Unmatched rows get null values."""
    return _join(rows, lookup_table, keys, "left")


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose key exists in ``right``."""
    return _join(left, right.select(*keys).distinct(), keys, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose key does not exist in ``right``."""
    return _join(left, right.select(*keys).distinct(), keys, "left_anti")


def lookup_keys(
    lookup_table: DataFrame, requests: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Look up each distinct key of ``requests`` in ``lookup_table``; ``found`` indicates whether it matched."""
    joined = lookup(
        requests.select(*keys).distinct(),
        lookup_table.select(lit(True).alias("found"), "*"),
        keys,
    )
    return joined.withColumn("found", col("found").isNotNull())


def _join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    right_aliases = {key: f"_their_{key}" for key in keys}
    join_conditions = [col(key).eqNullSafe(col(right_aliases[key])) for key in keys]
    return left.join(
        right.withColumnsRenamed(right_aliases), join_conditions, how
    ).drop(*right_aliases.values())
