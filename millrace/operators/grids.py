"""Dense grids for reports that must include every row and column combination, even those with no data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, inline, lit, struct

from millrace.functions.times import floor_div
from millrace.operators.ordered import with_sequential_ids
from millrace.scratch import materialize


def complete_grid(
    rows: DataFrame, row_keys: Sequence[str], column_keys: Sequence[str]
) -> DataFrame:
    """Return the Cartesian product of the distinct ``row_keys`` and distinct ``column_keys`` values in ``rows``.

    Both axes get sequential IDs and are joined to a distributed range of cell IDs. This spreads the output evenly
    across tasks whichever axis is large, and neither axis is collected or has to be broadcast.
    """
    axes = array(
        struct(struct(*row_keys).alias("line"), lit(None).alias("column")),
        struct(lit(None).alias("line"), struct(*column_keys).alias("column")),
    )
    labels = (
        rows.select(inline(axes))
        .distinct()
        .withColumn("is_line", col("line").isNotNull())
    )
    labels = materialize(with_sequential_ids(labels, "number", per=["is_line"]), "grid")
    n_rows, n_columns = labels.agg(count("line"), count("column")).first()
    cells = rows.sparkSession.range(n_rows * n_columns).select(
        floor_div("id", n_columns).alias("y"), (col("id") % n_columns).alias("x")
    )
    return (
        cells.join(
            labels.filter("is_line").select("line", col("number").alias("y")), "y"
        )
        .join(
            labels.filter("NOT is_line").select("column", col("number").alias("x")), "x"
        )
        .select("line.*", "column.*")
    )
