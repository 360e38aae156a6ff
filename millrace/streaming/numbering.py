"""Running word counts over a text stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from millrace.operators.counts import (
    add_up,
    count_by_key,
    explode_with_running_count,
    subtract_counts,
)
from millrace.operators.joins import lookup, semi_join
from millrace.operators.ordered import balanced_blocks, aggregate_preceding
from millrace.operators.words import tokenize
from millrace.scratch import cached
from millrace.sinks.table import Batch
from millrace.streaming.job import StreamJob, get_column_bounds


class RunningWordCounts(StreamJob):
    """Computes a running count per word in a text stream, ordered by the integer column ``order``, then by position.

    Rows with the same ``order`` value must be duplicates; they are all counted and numbered consecutively.
    ``occurrences`` stores each occurrence with its multiplicity (``copies``) and preceding count (``earlier``), and
    ``counts`` stores per-word totals for the next batch. A late row renumbers subsequent occurrences of its words.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None,
        text: str,
        order: str,
        dialect: str = "keep_empty",
    ):
        super().__init__(spark, folder, text=text, order=order, dialect=dialect)
        self.text = text
        self.order = order
        self.dialect = dialect
        self.occurrences = self._keyed_table("occurrences", [order, "position", "word"])
        self.counts = self._keyed_table("counts", ["word"])

    def numbered(self) -> DataFrame:
        """Return every occurrence with its ``running_count``."""
        return explode_with_running_count(self.occurrences.read()).select(
            self.order, "position", "word", "running_count"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(self.order, self.text)

    def apply(self, rows: DataFrame, batch: Batch) -> None:
        with cached(count_by_key(rows, rows.columns, "copies")) as texts:
            words = tokenize(texts, self.text, self.dialect)
            existing_df = self.occurrences.before(batch)
            if existing_df is None:
                counts_df = self._counted(words)
            else:
                overlap_df = existing_df.filter(
                    col(self.order) >= get_column_bounds(texts, self.order).low
                )
                counts_df = self._counted_on(
                    words, self.counts.before(batch), overlap_df
                )
            written_df = self.occurrences.upsert(counts_df, batch)
        self.counts.upsert(
            written_df.groupBy("word").agg(
                F.max(col("earlier") + col("copies")).alias("n")
            ),
            batch,
        )

    def _counted(self, words: DataFrame) -> DataFrame:
        """Add ``earlier``, the number of preceding occurrences of each word, starting from 0."""
        block = balanced_blocks(words, self.order, only_hot=["word"])
        counts_df = aggregate_preceding(
            words, ["word"], [self.order, "position"], block, earlier=(F.sum, "copies")
        )
        return counts_df.fillna(0, "earlier")

    def _counted_on(
        self, words: DataFrame, totals: DataFrame, overlap_df: DataFrame
    ) -> DataFrame:
        """Add ``earlier``, resuming from ``totals``, and recompute it for matching words in ``overlap_df``."""
        base_counts = semi_join(totals, words, ["word"])
        if not overlap_df.isEmpty():
            affected_df = semi_join(overlap_df, words, ["word"]).drop("earlier")
            base_counts = subtract_counts(
                base_counts, affected_df.withColumnRenamed("copies", "n"), "word"
            )
            words = add_up(words.unionByName(affected_df), self.occurrences.keys)
        counts_df = lookup(self._counted(words), base_counts, ["word"])
        return counts_df.withColumn(
            "earlier", col("earlier") + coalesce("n", lit(0))
        ).drop("n")
