import random
import struct
from collections import Counter

import pyarrow as pa
import pytest
import regex
from hypothesis import given
from hypothesis import strategies as st

from millrace.llm.bpe import (
    MAX_NATIVE_WORD_BYTES,
    decode,
    derive_merges,
    encode_documents,
    merge_by_heap,
)
from millrace.llm.vocabulary import SPLIT_PATTERN, distinct_runs
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    kept_its_columns,
    generate_text,
)

BYTES = [bytes([value]) for value in range(256)]


@pytest.fixture(scope="module")
def merges(pieces):
    return derive_merges(pieces)


def test_token_ids_match_tiktoken_and_round_trip(spark, pieces, library_bpe):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 100_000),
        "a" * 20_000,
        generate_text(1, 3000).replace(" ", ""),
        "\n" * 1500 + " x",
    ]
    texts += [
        "a" * n for n in (2, 3, 7, MAX_NATIVE_WORD_BYTES, MAX_NATIVE_WORD_BYTES + 1)
    ]
    texts += [
        "".join(rng.choices("the's  \n\t1é日😀.\u00a0\u2003\x85—", k=60))
        for _ in range(300)
    ]
    rows = [*enumerate(texts), (None, "twice"), (None, "twice")]
    encoded_df = encode_documents(make_documents(spark, rows), pieces, block_bytes=5000)
    actual = encoded_df.withColumn("decoded", decode("token_ids", pieces)).collect()

    expected = [
        (i, tuple(library_bpe.encode_ordinary(text or "")), (text or "").encode())
        for i, text in rows
    ]
    assert Counter(
        (row.doc_id, tuple(row.token_ids), bytes(row.decoded)) for row in actual
    ) == Counter(expected)
    assert all(map(kept_its_columns, actual))
    assert "Exchange" not in encoded_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("remembered_words", [0, 60, 1 << 20])
def test_token_ids_are_independent_of_word_cache_size(spark, remembered_words):
    vocabulary = [*BYTES, b"ka", b"to", b" ka", b"kato"]
    byte_ids, pairs = derive_merges(vocabulary)
    long_word = "kato" * MAX_NATIVE_WORD_BYTES
    texts = [
        long_word,
        *(generate_text(seed % 7, 40) for seed in range(30)),
        *EDGE_CASE_TEXTS,
        long_word,
        long_word,
        None,
    ]
    docs = spark.createDataFrame(
        [(text, "stale") for text in texts], "text string, packed_ids string"
    ).coalesce(1)
    encoded_df = encode_documents(
        docs,
        vocabulary,
        also_packed=True,
        block_bytes=200,
        remembered_words=remembered_words,
    )

    for text, (token_ids, packed_ids) in zip(texts, encoded_df.collect(), strict=True):
        word_byte_ids = [
            [byte_ids[value] for value in word.encode()]
            for word in regex.findall(SPLIT_PATTERN, text or "")
        ]
        assert token_ids == [
            token_id
            for word in word_byte_ids
            for token_id in merge_by_heap(word, pairs)
        ]
        assert packed_ids == struct.pack(f"<{len(token_ids)}I", *token_ids)


@given(word=st.text("aenrstéя日", min_size=1, max_size=40))
def test_heap_merge_matches_tiktoken(merges, library_bpe, word):
    byte_ids, pairs = merges
    assert merge_by_heap(
        [byte_ids[value] for value in word.encode()], pairs
    ) == library_bpe.encode_ordinary(word)


@given(
    st.lists(
        st.text("as'  \n\t1é.,<|\u00a0\u2003—", max_size=12), min_size=1, max_size=4
    )
)
def test_pretokenizing_runs_matches_pretokenizing_full_text(texts):
    runs, codes = distinct_runs(pa.array(texts))
    for text, text_codes in zip(texts, codes.to_pylist()):
        run_words = [
            word
            for code in text_codes
            for word in regex.findall(SPLIT_PATTERN, runs[code].as_py())
        ]
        assert run_words == regex.findall(SPLIT_PATTERN, text)


def test_merge_can_enable_higher_priority_merge(spark):
    docs = spark.createDataFrame(
        [("abcbc", "stale"), (None, "stale")], "TEXT string, token_ids string"
    )
    assert encode_documents(docs, [*BYTES, b"abc", b"abcb", b"bc"]).collect() == [
        ([257, ord("c")],),
        ([],),
    ]


def test_unknown_ids_decode_to_null(spark):
    df = spark.createDataFrame(
        [([255, 0],), ([],), (None,), ([1, 256],), ([-1],)], "ids array<int>"
    )
    assert [row[0] for row in df.select(decode("ids", BYTES)).collect()] == [
        b"\xff\x00",
        b"",
        None,
        None,
        None,
    ]


def test_empty_input_returns_no_rows(spark):
    assert encode_documents(make_documents(spark, []), BYTES).collect() == []


@pytest.mark.parametrize(
    ("vocabulary", "fault"),
    [(BYTES[1:], "single bytes"), ([*BYTES, b"abc"], "no merges lead")],
)
def test_rejects_invalid_byte_level_bpe_vocabulary(vocabulary, fault):
    with pytest.raises(ValueError, match=fault):
        derive_merges(vocabulary)
