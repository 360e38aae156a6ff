"""Tests for decoding, JSON parsing and tokenization. All messages, including malformed ones, are synthetic."""

import json
from datetime import UTC, datetime

import pytest

from millrace.functions.text import fingerprint, words
from millrace.operators.messages import (
    decode_keyed_messages,
    extract_api_events,
    extract_event_types,
    extract_page_views,
    extract_user_ids,
)
from tests.support import timestamp_at, make_df

EVENT = {
    "userId": 7,
    "appSessionId": "s1",
    "eventId": 3,
    "eventType": "click",
    "timestamp": "/Date(1411000000)/",
}
TIME = datetime(2014, 9, 18, 0, 26, 40, tzinfo=UTC)


def make_event(without: str | None = None, **overrides) -> str:
    return json.dumps(
        {name: value for name, value in (EVENT | overrides).items() if name != without}
    )


def run_extractor(spark, extractor, messages, **options) -> dict:
    rows = (
        extractor(make_df(spark, list(zip(messages)), "message STRING"), **options)
        .toArrow()
        .to_pylist()
    )
    return {row.pop("message"): tuple(row.values()) for row in rows}


def test_api_events_use_defaults_from_first_invalid_field_onward(spark):
    valid_fields = (7, "s1", 3, "click")
    defaults = (-1, None, -1, None, None)
    expected = {
        make_event(): (*valid_fields, TIME, None),
        make_event(userId="7"): (*valid_fields, TIME, None),
        make_event(timestamp="/Date(1411000000-0700)/"): (*valid_fields, TIME, None),
        make_event(timestamp="(1)\n/Date(1411000000)/ (utc)"): (
            *valid_fields,
            TIME,
            None,
        ),
        make_event(timestamp="/Date(253402300799)/"): (
            *valid_fields,
            datetime(9999, 12, 31, 23, 59, 59, tzinfo=UTC),
            None,
        ),
        make_event(timestamp="/Date(253402300800)/"): (*valid_fields, None, "date"),
        make_event(timestamp=f"/Date({'9' * 30})/"): (*valid_fields, None, "date"),
        make_event(timestamp="/Date(-5)/"): (*valid_fields, None, "date"),
        make_event(timestamp="2014-09-18"): (*valid_fields, None, "date"),
        make_event(timestamp=1411000000): (*valid_fields, None, "timestamp"),
        make_event(eventType=12): (7, "s1", 3, None, None, "eventType"),
        make_event(without="eventId"): (7, "s1", -1, None, None, "eventId"),
        make_event(without="appSessionId"): (7, None, -1, None, None, "appSessionId"),
        make_event(without="userId", userid=7): (*defaults, "userId"),
        make_event()[:-1]: (*defaults, "not_json"),
        f"[{make_event()}]": (*defaults, "not_json"),
        "": (*defaults, "not_json"),
        None: (*defaults, "not_json"),
    }
    assert run_extractor(spark, extract_api_events, expected) == expected


def test_time_unit_supports_milliseconds(spark):
    message = make_event(timestamp="/Date(1411000000250)/")
    assert run_extractor(spark, extract_api_events, [message])[message][4] is None
    millis_result = run_extractor(
        spark, extract_api_events, [message], time_unit="milliseconds"
    )
    assert millis_result[message][4] == TIME.replace(microsecond=250_000)
    with pytest.raises(ValueError, match="unit"):
        run_extractor(spark, extract_api_events, [message], time_unit="days")


def test_integer_coercion_rules(spark):
    valid = {
        "7.9": 7,
        "-7.9": -7,
        "1e3": 1_000,
        "1e-400": 0,
        "-0": 0,
        '"+007"': 7,
        f'"{"0" * 40}5"': 5,
    }
    valid |= {
        "2147483647.9": 2**31 - 1,
        "-2147483648.9": -(2**31),
        '"-2147483648"': -(2**31),
    }
    invalid = [
        "2147483648",
        "1e400",
        "9" * 50,
        "true",
        "null",
        "[7]",
        '{"userId":7}',
        '""',
        '"7.9"',
        '" 7"',
    ]
    invalid += [
        '"7\\n"',
        '"1e3"',
        '"+"',
        '"2147483648"',
        '"\N{ARABIC-INDIC DIGIT SEVEN}"',
    ]
    expected = {
        f'{{"userId":{text}}}': (n,)
        for text, n in (valid | dict.fromkeys(invalid, -1)).items()
    }
    assert run_extractor(spark, extract_user_ids, expected) == expected


def test_event_type_requires_only_a_top_level_string_field(spark):
    expected = {
        '{"eventType":"a\\"\\n"}': ('a"\n',),
        ' {\n"eventType" : ""}': ("",),
        '{"eventType":"null"}': ("null",),
        '{"eventType":null}': (None,),
        '{"eventType":1}': (None,),
        '{"detail":{"eventType":"a"}}': (None,),
    }
    assert run_extractor(spark, extract_event_types, expected) == expected


def test_distinguishes_strings_from_other_json_types_with_same_text(spark):
    non_strings = [
        "12",
        "-0",
        "1.5",
        "100.0",
        "1e-7",
        "1E+400",
        "-1e400",
        "9" * 50,
        "true",
        "false",
        "[1]",
        '{"a":1}',
    ]
    expected = {f'{{"eventType":{text}}}': (None,) for text in non_strings}
    expected |= {
        json.dumps({"eventType": text}): (text,)
        for text in [*non_strings, "Infinity", "1.0E-7", "12\n"]
    }
    assert run_extractor(spark, extract_event_types, expected) == expected


@pytest.mark.parametrize(
    ("schema", "rows"),
    [
        (
            "a STRING",
            [(None,), ("",), ("null",), ("\N{LATIN SMALL LETTER Y WITH DIAERESIS}",)],
        ),
        (
            "a STRING, b STRING",
            [("x", None), (None, "x"), ("x", ""), ("", "x"), (None, None)],
        ),
        ("a TIMESTAMP", [(timestamp_at(0),), (timestamp_at(1e-6),)]),
    ],
)
def test_similar_values_have_distinct_fingerprints(spark, schema, rows):
    duplicated_df = make_df(spark, rows * 2, schema)
    assert duplicated_df.select(
        fingerprint(duplicated_df, duplicated_df.columns)
    ).distinct().dropna().count() == len(rows)


def test_page_views_report_first_validation_error(spark):
    expected = {
        '{"time":"5","userid":"007","pagename":""}': (5, "7", "", None),
        '{"time":5,"userId":7,"pagename":"p"}': (5, "anonymous", "p", None),
        '{"time":5,"pagename":404}': (5, "anonymous", None, "bad_pagename"),
        '{"time":"soon"}': (None, "anonymous", None, "bad_time"),
        "17": (None, "anonymous", None, "not_json"),
        None: (None, "anonymous", None, "not_json"),
    }
    assert run_extractor(spark, extract_page_views, expected) == expected


def test_decode_keyed_messages_builds_map_and_replaces_invalid_utf8(spark):
    log_df = make_df(
        spark,
        [(b"k", b"\xc2Ho"), (b"", None), (None, b"")],
        "msg_key BINARY, payload BINARY",
    )
    expected_text = "\N{REPLACEMENT CHARACTER}Ho"
    assert decode_keyed_messages(log_df).select(
        "keyed", "key_text", "message", "entry"
    ).collect() == [
        (True, "k", expected_text, {"k": expected_text}),
        (True, "", None, {"": None}),
        (False, None, "", None),
    ]


@pytest.mark.parametrize(
    ("dialect", "expected"),
    [
        (
            "keep_empty",
            [["", "a", "", "b", "", ""], [""], ["", "", ""], ["a\tb\n"], None],
        ),
        ("drop_trailing", [["", "a", "", "b"], [""], [], ["a\tb\n"], None]),
        ("white_space", [["a", "b"], [], [], ["a", "b"], None]),
    ],
)
def test_splitting_dialects(spark, dialect, expected):
    df = make_df(
        spark, [(" a  b  ",), ("",), ("  ",), ("a\tb\n",), (None,)], "text STRING"
    )
    assert [row[0] for row in df.select(words("text", dialect)).collect()] == expected
