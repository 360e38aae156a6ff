"""Histograms of per-key counts and their changes across batches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    lead,
    lit,
    sequence,
    struct,
)

from millrace.arguments import require_at_least
from millrace.functions.times import floor_div
from millrace.operators.counts import add_up, count_by_key, running_total_by_batch
from millrace.scratch import materialize


def count_histogram(counts: DataFrame, width: int = 10) -> DataFrame:
    """Bin the counts ``n`` into buckets of size ``width`` and return the number of keys (``n_keys``) per ``bucket``."""
    require_at_least(1, width=width)
    return count_by_key(
        counts.select(floor_div("n", width).alias("bucket")), ["bucket"], "n_keys"
    )


def bucket_deltas(changes: DataFrame, key: str, width: int = 10) -> DataFrame:
    """Convert ``cumulative_count_changes`` output to a ``delta``: +1 when a key enters a bucket, -1 when it leaves."""
    require_at_least(1, width=width)
    new_bucket = floor_div("n", width)
    old_bucket = floor_div("prev_n", width)
    deltas = array(
        struct(new_bucket.alias("bucket"), lit(1).alias("delta")),
        struct(old_bucket.alias("bucket"), lit(-1).alias("delta")),
    )
    return (
        changes.filter(~new_bucket.eqNullSafe(old_bucket))
        .select("txid", key, inline(deltas))
        .dropna(subset="bucket")
    )


def histogram_history(deltas: DataFrame, batches: DataFrame) -> DataFrame:
    """Return a histogram snapshot ``(txid, bucket, n_keys)`` after each distinct ``txid`` in ``batches``.

    A bucket appears in every snapshot from its first delta onward, even if it becomes empty. Its count is
    forward-filled until its next change, so only rows that belong in the output are generated.
    """
    batch_numbers = materialize(
        running_total_by_batch(batches.select("txid").distinct(), lit(1), "step"),
        "steps",
    )
    window = Window.partitionBy("bucket").orderBy("step")
    net_deltas = add_up(
        deltas.select("txid", "bucket", "delta"), ["txid", "bucket"]
    ).join(batch_numbers, "txid")
    intervals = net_deltas.select(
        "bucket",
        "step",
        F.sum("delta").over(window).alias("n_keys"),
        lead("step", default=batch_numbers.count() + 1).over(window).alias("until"),
    )
    filled = intervals.withColumn("step", explode(sequence("step", col("until") - 1)))
    return filled.join(batch_numbers, "step").select("txid", "bucket", "n_keys")
