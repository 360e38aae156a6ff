"""Property-based tests comparing Spark expressions with plain Python. Each Hypothesis example is a whole table."""

import json
import re
from collections import Counter
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from millrace.functions.json_fields import integer_field, string_field, with_json_fields
from millrace.functions.text import words
from millrace.operators.counts import count_by_key, cumulative_count_changes
from millrace.operators.histograms import bucket_deltas
from millrace.operators.ordered import balanced_blocks
from tests.support import to_multiset, make_df

HYPOTHESIS_SETTINGS = settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)

NUMBERS = st.from_regex(
    r"-?(0|[1-9][0-9]{0,11})(\.[0-9]{1,3})?([eE][+-]?[0-9]{1,3})?", fullmatch=True
)
OTHER_JSON_VALUES = st.sampled_from(["true", "false", "null", "[]", '["7"]', '{"v":7}'])
STRINGS = (
    st.text() | st.text("+-0123456789 .E", max_size=4) | NUMBERS | OTHER_JSON_VALUES
)
JSON_VALUES = NUMBERS | OTHER_JSON_VALUES | STRINGS.map(json.dumps)


def parse_integer(value: object) -> int | None:
    is_parseable = (
        isinstance(value, Decimal)
        or isinstance(value, str)
        and re.fullmatch(r"[+-]?[0-9]+", value)
    )
    return int(value) if is_parseable and -(2**31) <= int(value) < 2**31 else None


@HYPOTHESIS_SETTINGS
@given(st.lists(JSON_VALUES, min_size=100))
def test_json_fields_are_parsed_by_type(spark, values):
    documents_df = make_df(
        spark,
        [(f'{{"n":{value},"s":{value}}}',) for value in values],
        "document STRING",
    )
    fields_df = with_json_fields(
        documents_df, "document", {"n": integer_field, "s": string_field}, "fields"
    )
    parsed = [
        json.loads(value, parse_int=Decimal, parse_float=Decimal) for value in values
    ]
    expected = [
        (parse_integer(value), value if isinstance(value, str) else None)
        for value in parsed
    ]
    assert fields_df.select("fields.*").collect() == expected


@HYPOTHESIS_SETTINGS
@given(st.lists(st.text("a  \t\n\x0b\x1f\N{NO-BREAK SPACE}", max_size=6), min_size=100))
def test_tokenization_matches_python_split(spark, texts):
    def expected_tokens(text: str) -> tuple[list[str], ...]:
        without_trailing = (
            text.rstrip(" ").split(" ") if text.strip(" ") or not text else []
        )
        return (
            text.split(" "),
            without_trailing,
            [word.decode() for word in text.encode().split()],
        )

    splits = [
        words("text", dialect)
        for dialect in ("keep_empty", "drop_trailing", "white_space")
    ]
    assert make_df(spark, list(zip(texts)), "text STRING").select(
        splits
    ).collect() == list(map(expected_tokens, texts))


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.tuples(st.integers(-2, 2), st.integers(-(2**63), 2**63 - 1)), min_size=100
    )
)
def test_blocks_are_monotonic_in_sort_order(spark, sort_keys):
    df = make_df(spark, sorted(sort_keys), "major INT, minor BIGINT")
    blocks = [
        block for (block,) in df.select(balanced_blocks(df, "major", "minor")).collect()
    ]
    assert blocks == sorted(blocks)


@HYPOTHESIS_SETTINGS
@given(
    st.lists(st.tuples(st.integers(0, 5), st.sampled_from("abcdef")), min_size=40),
    st.integers(1, 5),
)
def test_bucket_deltas_sum_to_final_histogram(spark, rows, width):
    changes_df = cumulative_count_changes(
        count_by_key(make_df(spark, rows, "txid BIGINT, key STRING"), ["txid", "key"]),
        "key",
    )
    totals_df = (
        bucket_deltas(changes_df, "key", width)
        .groupBy("bucket")
        .agg(F.sum("delta").alias("n_keys"))
    )
    histogram = Counter(n // width for n in Counter(key for _, key in rows).values())
    assert to_multiset(totals_df.filter("n_keys != 0")) == Counter(histogram.items())
