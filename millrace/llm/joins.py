"""Join helpers that avoid shuffling a large table by broadcasting the other side when its row count is small."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from millrace.scratch import materialize

# About 100 MB as a hash table, assuming a few dozen bytes per row.
MAX_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(
    df: DataFrame, label: str, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Materialize a narrow DataFrame for a join, adding a broadcast hint if it has at most ``max_rows`` rows.

    Larger inputs fall back to a shuffle join, where adaptive query execution handles skewed keys on the other side.
    """
    materialized = materialize(df, label)
    return broadcast(materialized) if materialized.count() <= max_rows else materialized
