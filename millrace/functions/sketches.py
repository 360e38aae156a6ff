"""HyperLogLog sketches for distinct counts. Merge with ``hll_union_agg``; estimate with ``hll_sketch_estimate``."""

from pyspark.sql import Column
from pyspark.sql.functions import col, hll_sketch_agg, when, xxhash64

# A sketch has 2 ** precision registers; 8,192 registers give a standard error of about 1.2%.
DEFAULT_PRECISION = 13


def distinct_sketch(column: str, precision: int = DEFAULT_PRECISION) -> Column:
    """Aggregate the non-null values of ``column`` into an HLL sketch of bounded size.

    Values are hashed first to support any data type and to count the empty string, which the sketch would ignore.
    """
    if not 4 <= precision <= 21:
        raise ValueError(f"precision must be between 4 and 21, not {precision}")
    return hll_sketch_agg(when(col(column).isNotNull(), xxhash64(column)), precision)
