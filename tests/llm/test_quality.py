import math
from collections import Counter

import pytest
import regex
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from millrace.llm.quality import TOKEN_PATTERN, fit_log_ratios, score_quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    kept_its_columns,
    numbered,
    generate_text,
    uses_python_udf,
    split_words,
)


def ids(spark, values):
    return spark.createDataFrame([(value,) for value in values], "doc_id bigint")


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_quality_counts_match_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a a",
        "a a a a a a",
        "x\nx\n \n \nx \nx\r\nx",
        "ab c d e f g a bc d e f g",
    ]
    texts += [f"a b c d e {generate_text(1, n)} a b c d e" for n in (39, 40)] + [
        generate_text(2, 150_000) + " " + generate_text(2, 100)
    ]
    scored_df = score_quality(numbered(spark, texts), [0.0])
    for row in scored_df.collect():
        actual = (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
            row.base_failed,
        )
        assert (
            actual == reference_counts(row.text)
            and row.kept != row.base_failed
            and kept_its_columns(row)
        )
    assert not uses_python_udf(scored_df)


def test_scores_match_reference_log_likelihood_ratio(spark):
    rows = [
        (1, "good text, good."),
        (1, "good text, good."),
        (2, "bad ### text ###"),
        (None, "naïve 42"),
        (3, None),
    ]
    tokens = {text: regex.findall(TOKEN_PATTERN, text or "") for _, text in rows}
    bigrams = {
        text: list(zip(["", *doc_tokens], doc_tokens))
        for text, doc_tokens in tokens.items()
    }
    hashed_df = spark.createDataFrame(
        sum(bigrams.values(), []), "a string, b string"
    ).select("*", F.hash("b"), F.hash("*"))
    buckets = {
        (a, b): [unigram % 64, bigram % 64]
        for a, b, unigram, bigram in hashed_df.collect()
    }
    features = {
        text: [bucket for pair in doc_bigrams for bucket in buckets[pair]]
        for text, doc_bigrams in bigrams.items()
    }
    raw, trusted = (
        Counter(bucket for _, text in subset for bucket in features[text])
        for subset in (rows, rows[:2])
    )
    expected = [
        math.log((trusted[i] + 5) / (raw[i] * trusted.total() / raw.total() + 5))
        for i in range(64)
    ]

    log_ratios = fit_log_ratios(
        make_documents(spark, rows), ids(spark, [1, 1, None, 99]), buckets=64
    )
    assert log_ratios == pytest.approx(expected, abs=1e-4)
    for row in score_quality(make_documents(spark, rows), log_ratios).collect():
        doc_log_ratios = [expected[bucket] for bucket in features[row.text]]
        assert row.log_ratio == pytest.approx(
            sum(doc_log_ratios) / max(len(doc_log_ratios), 1), abs=1e-4
        )


def test_keeps_unlabelled_clean_text_and_filters_noisy_text(spark):
    # The noisy text is synthetic: clean text with symbols inserted between words.
    clean = [generate_text(seed, 150) for seed in range(200)]
    noisy = [
        generate_text(seed, 150).replace(" ", separator)
        for seed, separator in enumerate([" | ", "### ", "!! "] * 6, 500)
    ]
    docs = numbered(spark, clean + noisy)
    scored_df = score_quality(docs, fit_log_ratios(docs, ids(spark, range(0, 200, 3))))
    assert sorted(row.doc_id for row in scored_df.filter("kept").collect()) == list(
        range(200)
    )


def test_only_count_rules_apply_without_trusted_text_and_threshold_is_inclusive(spark):
    docs = numbered(spark, [generate_text(0, 30)]).withColumn("kept", lit("stale"))
    assert (
        score_quality(
            docs, fit_log_ratios(docs, ids(spark, []), buckets=8), threshold=0
        )
        .first()
        .kept
        is True
    )
    assert score_quality(
        docs.limit(0), fit_log_ratios(docs.limit(0), ids(spark, [1]), buckets=8)
    ).isEmpty()
