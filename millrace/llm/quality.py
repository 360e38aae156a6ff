"""Quality rules: counts that expose broken text, and a likelihood ratio between trusted text and the raw corpus.

The ratio follows Xie et al. 2023, "Data Selection for Language Models via Importance Resampling": unigrams and bigrams
are hashed into a fixed number of buckets, and each corpus is a multinomial over them. Everything here is a built-in
expression, and judging a document needs no shuffle.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    explode,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from millrace.arguments import require_at_least
from millrace.llm.columns import WORD_PATTERN, large_literal, let, with_fields, words
from millrace.llm.joins import broadcast_if_small

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOL_PATTERN = "[#*$%&|<>]"

# Runs of letters and digits, and runs of other marks. Case and punctuation stay, since junk shows in both.
TOKEN_PATTERN = r"[\p{L}\p{N}\p{M}]+|[^\s\p{L}\p{N}\p{M}]+"


def fit_log_ratios(
    docs: DataFrame,
    trusted_ids: DataFrame,
    *,
    buckets: int = 32_768,
    prior: float = 5.0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> list[float]:
    """Return for each bucket the log of its probability in the trusted documents over that in all of ``docs``.

    Every row is counted, repeated ones again, and each task passes on at most one row per bucket. Both sides of the
    ratio get ``prior`` more counts at the trusted corpus's size, so rare buckets stay near 0. A null id is never
    trusted, and with no trusted text every ratio is 0. Text that is copied in bulk but never trusted scores low.
    """
    require_at_least(1, buckets=buckets)
    if prior <= 0:
        raise ValueError(f"prior must be positive, not {prior}")
    trusted = trusted_ids.select(
        col(id_column).alias("id"), lit(True).alias("is_trusted")
    ).distinct()
    texts = docs.select(col(id_column).alias("id"), col(text_column).alias("text"))
    texts = texts.join(broadcast_if_small(trusted, "trusted-ids"), "id", "left")

    tokens = texts.select("is_trusted", _tokenize(col("text")).alias("token"))
    with_previous = arrays_zip("token", array_prepend("token", "").alias("previous"))
    pairs = tokens.select("is_trusted", inline(with_previous)).filter(
        col("token").isNotNull()
    )
    features = explode(array(*_ngram_buckets(col("previous"), col("token"), buckets)))
    counted = pairs.select("is_trusted", features.alias("bucket")).groupBy("bucket")
    counts = counted.agg(
        F.count("is_trusted").alias("trusted"), F.count("*").alias("raw")
    ).collect()

    trusted_share = sum(row.trusted for row in counts) / max(
        sum(row.raw for row in counts), 1
    )
    log_ratios = [0.0] * buckets
    for row in counts:
        log_ratios[row.bucket] = round(
            math.log((row.trusted + prior) / (row.raw * trusted_share + prior)), 4
        )
    return log_ratios


def score_quality(
    docs: DataFrame,
    log_ratios: Sequence[float],
    *,
    threshold: float = -0.4,
    text_column: str = "text",
) -> DataFrame:
    """Add each document's counts, its ``log_ratio`` per n-gram, and whether it is ``kept``.

    The counts are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (lines with a word
    that equal an earlier line) and ``n_repeat_words`` (words inside any five-word window that occurs more than once).
    ``base_failed`` marks texts of under ten words or with over a fifth of their words repeated. A text is kept if it
    passes that and its log ratio is at least ``threshold``; a tie with the threshold keeps it.

    Each row is judged by its whole text alone, so equal texts get equal verdicts. A null or empty text has counts and
    a log ratio of 0 and is not kept.
    """
    text = coalesce(col(text_column), lit(""))

    def measures(all_words: Column) -> Column:
        counts = {
            "n_words": size(all_words),
            "word_chars": length(concat_ws("", all_words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": _count_duplicate_lines(text),
            "n_repeat_words": _count_repeated_words(all_words),
        }
        counted = [count.cast("bigint").alias(name) for name, count in counts.items()]
        return struct(*counted, _mean_log_ratio(text, log_ratios).alias("log_ratio"))

    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return (
        with_fields(docs, let(words(text), measures))
        .withColumn("base_failed", (col("n_words") < MIN_WORDS) | is_repetitive)
        .withColumn("kept", ~col("base_failed") & (col("log_ratio") >= threshold))
    )


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(text, lit(TOKEN_PATTERN), 0)


def _ngram_buckets(previous: Column, token: Column, buckets: int) -> list[Column]:
    """Return the buckets of the unigram and the bigram that end in ``token``. The first follows the empty string."""
    return [
        pmod(F.hash(token), lit(buckets)),
        pmod(F.hash(previous, token), lit(buckets)),
    ]


def _mean_log_ratio(text: Column, log_ratios: Sequence[float]) -> Column:
    def mean(table: Column, tokens: Column) -> Column:
        def both_ratios(token: Column, i: Column) -> Column:
            unigram, bigram = _ngram_buckets(
                coalesce(get(tokens, i - 1), lit("")), token, len(log_ratios)
            )
            return table[unigram] + table[bigram]

        total = aggregate(
            transform(tokens, both_ratios),
            lit(0.0),
            lambda so_far, ratio: so_far + ratio,
        )
        return total / greatest(2.0 * size(tokens), lit(1.0))

    table = large_literal(list(log_ratios), "array<double>")
    return let(
        table, lambda ratios: let(_tokenize(text), lambda tokens: mean(ratios, tokens))
    )


def _count_duplicate_lines(text: Column) -> Column:
    with_words = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(with_words, lambda lines: size(lines) - size(array_distinct(lines)))


def _count_repeated_words(all_words: Column) -> Column:
    """Count the words that repeated windows cover. Windows are compared by 64-bit hashes, in n log n time."""

    def count(windows: Column) -> Column:
        numbered = transform(
            windows, lambda window, i: struct(window.alias("window"), i.alias("start"))
        )
        covered = let(
            let(sort_array(numbered), _repeated_window_starts), _count_covered_words
        )
        return when(size(array_distinct(windows)) < size(windows), covered).otherwise(0)

    starts = sequence(lit(0), size(all_words) - REPEAT_WINDOW)
    hashes = transform(
        starts,
        lambda i: xxhash64(*(all_words[i + step] for step in range(REPEAT_WINDOW))),
    )
    return when(size(all_words) > REPEAT_WINDOW, let(hashes, count)).otherwise(0)


def _repeated_window_starts(by_window: Column) -> Column:
    def has_twin(entry: Column, i: Column) -> Column:
        before = get(by_window, i - 1)
        after = get(by_window, i + 1)
        return (entry["window"] == before["window"]) | (
            entry["window"] == after["window"]
        )

    return sort_array(F.filter(by_window, has_twin)["start"])


def _count_covered_words(starts: Column) -> Column:
    """Each window adds the words up to the start of the next one, or all of its own."""
    added = transform(
        starts, lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW))
    )
    return aggregate(added, lit(0), lambda so_far, n: so_far + n)
