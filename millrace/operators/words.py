"""Tokenization, word counts, and word count lookups for ``(request_id, args)`` requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    explode,
    explode_outer,
    inline,
    lit,
    posexplode,
    struct,
    unix_micros,
)

from millrace.functions.text import DIALECTS, words
from millrace.operators.counts import count_by_key
from millrace.operators.joins import lookup
from millrace.operators.ordered import aggregate_as_of
from millrace.scratch import materialize


def tokenize(df: DataFrame, text_col: str, dialect: str = "drop_trailing") -> DataFrame:
    """Explode ``text_col`` into one row per ``word`` with its zero-based ``position``, dropping the original column."""
    return df.select(
        *df.drop(text_col).columns,
        posexplode(words(text_col, dialect)).alias("position", "word")
    )


def tokenize_all_dialects(df: DataFrame, text_col: str) -> DataFrame:
    """Tokenize with every ``dialect`` in a single pass for comparison."""
    splits = array(
        *(
            struct(lit(d).alias("dialect"), words(text_col, d).alias("pieces"))
            for d in DIALECTS
        )
    )
    passthrough_cols = df.drop(text_col).columns
    by_dialect = df.select(*passthrough_cols, inline(splits))
    return by_dialect.select(
        *passthrough_cols, "dialect", posexplode("pieces").alias("position", "word")
    )


def count_words(
    df: DataFrame, text_col: str, dialect: str = "drop_trailing"
) -> DataFrame:
    """Count the words in ``text_col`` of a batch or streaming DataFrame, returning ``word, n``."""
    return count_by_key(tokenize(df.select(text_col), text_col, dialect), ["word"])


def phrase_totals(requests: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Sum the counts of the words in each ``(request_id, args)`` request as ``total``; unknown words count as 0."""
    request_words = requests.select(
        "request_id", explode_outer(words("args")).alias("word")
    )
    return _total_per_request(
        lookup(request_words, word_counts.dropna(subset="word"), ["word"])
    )


def counts_at_request_time(
    requests: DataFrame, texts: DataFrame, text_col: str, time_col: str
) -> DataFrame:
    """Return the count ``n`` of each distinct word in a request as of ``requested_at``, or null if not yet seen."""
    return _word_counts_as_of(
        requests, explode(array_distinct(words("args"))), texts, text_col, time_col
    )


def phrase_totals_at_request_time(
    requests: DataFrame, texts: DataFrame, text_col: str, time_col: str
) -> DataFrame:
    """Compute point-in-time ``phrase_totals`` for each request as of its ``requested_at``."""
    return _total_per_request(
        _word_counts_as_of(
            requests, explode_outer(words("args")), texts, text_col, time_col
        )
    )


def _word_counts_as_of(
    requests: DataFrame, word: Column, texts: DataFrame, text_col: str, time_col: str
) -> DataFrame:
    request_words = requests.select(
        "request_id", word.alias("word"), unix_micros("requested_at").alias("at")
    )
    tokens = texts.select(
        explode(words(text_col)).alias("word"), unix_micros(time_col).alias("at")
    )
    tokens = tokens.join(
        materialize(request_words.select("word").distinct(), "asked-words"),
        "word",
        "left_semi",
    )
    return aggregate_as_of(
        request_words, tokens, ["word"], "at", n=(F.sum, lit(1))
    ).drop("at")


def _total_per_request(word_counts: DataFrame) -> DataFrame:
    return word_counts.groupBy("request_id").agg(
        coalesce(F.sum("n"), lit(0)).alias("total")
    )
