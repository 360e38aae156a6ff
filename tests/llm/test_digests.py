import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from millrace.llm.batches import bytes_and_offsets
from millrace.llm.digests import (
    MIN_WINS,
    N_CLASSES,
    WINDOW,
    similarity_digest,
    feature_starts,
    fit_rarity_ranks,
    digest_similarity,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, numbered, generate_text


def reference_entropy_classes(text):
    data = (text or "").encode()
    windows = (Counter(data[i : i + WINDOW]) for i in range(len(data) - WINDOW + 1))
    return [
        sum(round(8 * n * math.log2(n)) for n in counts.values()) for counts in windows
    ]


def reference_features(text, ranks):
    ranked = [
        (ranks[entropy], i) for i, entropy in enumerate(reference_entropy_classes(text))
    ]
    windows = (
        ranked[max(start, 0) : start + WINDOW]
        for start in range(1 - WINDOW, len(ranked))
    )
    return sorted(
        i
        for (_, i), wins in Counter(min(window) for window in windows if window).items()
        if wins >= MIN_WINS
    )


@pytest.fixture(scope="module")
def rarity(spark):
    return fit_rarity_ranks(
        numbered(spark, [generate_text(seed, 500) for seed in range(20)])
    )


def test_rarity_ranks_order_entropy_classes_by_frequency(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "=" * 100,
        generate_text(0, 12_000),
        generate_text(1, 40),
        generate_text(1, 40),
    ]
    counts = Counter(
        entropy for text in texts for entropy in reference_entropy_classes(text)
    )
    assert np.argsort(fit_rarity_ranks(numbered(spark, texts))).tolist() == sorted(
        range(N_CLASSES), key=counts.__getitem__
    )


def test_features_match_reference_across_text_and_chunk_boundaries(rarity):
    texts = [
        "",
        generate_text(0, 3),
        "x" * 31,
        generate_text(1, 50)[:32],
        "",
        "ab" * 60,
        generate_text(2, 22_000),
        generate_text(3, 9),
        generate_text(4, 30),
    ]
    data, offsets = bytes_and_offsets(pa.array(texts))
    expected = [
        offset + i
        for offset, text in zip(offsets, texts)
        for i in reference_features(text, rarity)
    ]
    assert (
        feature_starts(data, offsets, np.array([*rarity, N_CLASSES], np.int32)).tolist()
        == expected
    )


def test_digest_is_independent_of_adjacent_rows(spark, rarity):
    texts = [
        *EDGE_CASE_TEXTS,
        " " * 5000,
        generate_text(0, 300),
        generate_text(1, 400_000),
    ]
    df = make_documents(spark, [(None, text) for text in texts + texts[::-1]]).select(
        "text", similarity_digest("text", rarity)
    )
    actual = {(text or "", bytes(digest)) for text, digest in df.collect()}
    assert len(actual) == len({digest for _, digest in actual}) == len(texts) - 1
    assert all(
        digest and len(digest) % 256 == 0 and len(digest) <= 256 + len(text) / 10
        for text, digest in actual
    )


def test_similarity_reflects_text_overlap(spark, rarity):
    text = generate_text(0, 600)
    other = generate_text(1, 600)
    long_text = generate_text(2, 20_000)
    cases = [
        (text, text, 1, 1),
        (None, "", 1, 1),
        (text, "a new start " + text, 0.9, 1),
        (text, text[:2000] + other[2000:], 0.3, 0.65),
        (text, other, 0, 0.03),
        (text[1000:1500], text, 0.7, 1),
        (long_text, long_text[3000:], 0.4, 1),
        (long_text, generate_text(3, 20_000), 0, 0.03),
        ("short", "shirt", 0, 0),
    ]
    df = spark.createDataFrame(
        [case[:2] for case in cases], "a string, b string"
    ).coalesce(1)
    df = df.select(
        similarity_digest("a", rarity).alias("a"),
        similarity_digest("b", rarity).alias("b"),
    )
    for (*_, low, high), (score_ab, score_ba) in zip(
        cases,
        df.select(digest_similarity("a", "b"), digest_similarity("b", "a")).collect(),
    ):
        assert low <= score_ab == score_ba <= high


def test_handles_null_digests_and_empty_input(spark):
    assert spark.createDataFrame([(None,)], "a binary").select(
        digest_similarity("a", "a")
    ).first() == (None,)
    empty_df = make_documents(spark, [])
    assert (
        empty_df.select(similarity_digest("text", fit_rarity_ranks(empty_df))).collect()
        == []
    )
