"""Settings and helpers shared by the named corpus jobs and the corpus pipeline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    conv,
    lit,
    rpad,
    substring,
)

from millrace.operators.ordered import balanced_blocks, aggregate_preceding
from millrace.scratch import materialize

# Vocabulary files: a tokenizer for the token files, and multilingual ranks for BPE and language identification.
TOKENIZER_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def trusted_ids(labels: DataFrame) -> DataFrame:
    """Return the ids of documents labelled as high quality and not flagged as toxic."""
    return labels.filter((col("quality") == 1) & ~col("toxic").eqNullSafe(1)).select(
        "doc_id"
    )


def sharpening_schedule(docs: DataFrame) -> DataFrame:
    """Build a schedule whose mean weights cycle through 1, 2, 3 over the sources, sorted by name with nulls last.

    Weights start halfway between a uniform mix and their mean, and end the same distance past the mean.
    """
    sources = materialize(docs.select("source").distinct(), "sources")
    block = balanced_blocks(
        sources, *(_prefix_sort_key(col("source"), start) for start in range(1, 29, 7))
    )
    ranked = aggregate_preceding(
        sources, [], [asc_nulls_last("source")], block, rank=(F.sum, lit(1))
    )
    sources = ranked.withColumn("mean", coalesce("rank", lit(0)) % 3 + 1)
    delta = (col("mean") - 2) / 2
    weights = array(col("mean") - delta, col("mean") + delta)
    return materialize(sources.select("source", weights.alias("weights")), "schedule")


def _prefix_sort_key(name: Column, start: int) -> Column:
    """Encode seven bytes of ``name`` as an order-preserving integer, nulls last. Used only for partitioning."""
    hex_digits = rpad(F.hex(substring(name.cast("binary"), start, 7)), 14, "0")
    return coalesce(conv(hex_digits, 16, 10).cast("bigint"), lit(1 << 56))
