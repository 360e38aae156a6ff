"""Tests for tool call linking and validation. All conversations and tools are synthetic."""

import json
import random

import pytest
from pyspark.sql.functions import col, lit

from millrace.llm.json_schema import matches_schema, parse_json_strict
from millrace.llm.tool_calls import link_tool_calls, build_transcripts
from tests.llm.corpus import uses_python_udf

MESSAGES_SCHEMA = (
    "conv_id bigint, turn int, role string, text string,"
    " tool_calls array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>,"
    " tool_call_id string"
)
TOOLS = {"look": {"type": "object", "properties": {"n": {"type": "integer"}}}}


def make_tool_call(call_id, *depends_on, name="look", arguments="{}"):
    return call_id, name, arguments, list(depends_on)


def make_assistant_message(conv_id, turn, *calls):
    return conv_id, turn, "assistant", None, list(calls), None


def make_tool_response(conv_id, turn, call_id):
    return conv_id, turn, "tool", f"at {turn}", None, call_id


def run_link_tool_calls(spark, rows):
    conflicting_cols = {
        name: lit(0)
        for name in ("message", "calls", "link", "position", "json", "problems", "rank")
    }
    return link_tool_calls(
        spark.createDataFrame(rows, MESSAGES_SCHEMA).withColumns(conflicting_cols),
        TOOLS,
    )


def test_calls_and_results_are_sorted_in_dependency_order(spark):
    rng, rows, expected = random.Random(0), [], {}
    for conv_id in range(30):
        dependencies, depths = {}, {}
        for call_id in "abcdefg"[: rng.randint(1, 7)]:
            dependencies[call_id] = rng.sample(
                sorted(dependencies), min(len(dependencies), rng.randint(0, 2))
            )
            depths[call_id] = max(
                (depths[dependency] + 1 for dependency in dependencies[call_id]),
                default=0,
            )
        call_order, result_order = (
            rng.sample(sorted(dependencies), len(dependencies)) for _ in range(2)
        )
        rows.append(
            make_assistant_message(
                conv_id,
                1,
                *(
                    make_tool_call(call_id, *dependencies[call_id])
                    for call_id in call_order
                ),
            )
        )
        rows += [
            make_tool_response(conv_id, 2 * turn, call_id)
            for turn, call_id in enumerate(result_order)
        ]
        rows.append((conv_id, 3, "user", "thanks", None, None))
        expected[conv_id] = sorted(call_order, key=depths.get)

    transcripts_df = build_transcripts(run_link_tool_calls(spark, rows))
    for row in transcripts_df.collect():
        assistant_message, *results, user_message = json.loads(row.json)["messages"]
        assert [call["id"] for call in assistant_message["tool_calls"]] == expected.pop(
            row.conv_id
        )
        assert [result["tool_call_id"] for result in results] == [
            call["id"] for call in assistant_message["tool_calls"]
        ]
        assert (
            user_message == {"content": "thanks", "role": "user"}
            and row.problems == []
            and row.n_calls == len(results)
        )
    assert not expected and not uses_python_udf(transcripts_df)


def test_reports_all_validation_errors_and_emits_canonical_json(spark):
    cases = [
        (
            make_assistant_message(
                None,
                0,
                make_tool_call(
                    "a",
                    arguments=' {"z": [1.50, {"b": null, "a": "\\u00e9"}],\n"n": 2.0} ',
                ),
                None,
            ),
            [],
        ),
        (make_tool_response(None, 50, "a"), []),
        (
            make_assistant_message(
                None, 1, make_tool_call("b", "a", None, arguments='{"n": 0.5}')
            ),
            ["invalid_arguments", "missing_result"],
        ),
        (
            make_assistant_message(
                None, 2, make_tool_call("c", arguments='{"n": 1} x')
            ),
            ["malformed_arguments", "missing_result"],
        ),
        (
            make_assistant_message(None, 3, make_tool_call("a", name="other")),
            ["duplicate_call", "unknown_tool"],
        ),
        (
            make_assistant_message(
                None,
                4,
                make_tool_call("d", "e"),
                make_tool_call("e", "d"),
                make_tool_call("f"),
            ),
            ["dependency_cycle", "missing_result"],
        ),
        (
            make_assistant_message(None, 5, make_tool_call("g", "h")),
            ["missing_result", "unknown_dependency"],
        ),
        (
            make_assistant_message(
                None, 6, make_tool_call("h"), (None, None, None, None)
            ),
            ["malformed_arguments", "missing_result"],
        ),
        (make_tool_response(None, 7, "nobody"), ["orphan_result"]),
        ((None, 8, "user", '"long"\n' * 100_000, [], None), []),
        (make_tool_response(None, 51, "a"), ["duplicate_result"]),
        ((None,) * 6, []),
    ]
    actual = (
        run_link_tool_calls(spark, [row for row, _ in cases] * 2)
        .orderBy("position")
        .collect()
    )
    assert [(row.position, row.problems) for row in actual] == list(
        enumerate(errors for _, errors in cases)
    )
    for row in actual:
        assert row.json == json.dumps(
            json.loads(row.json),
            sort_keys=True,
            separators=(",", ":"),
            ensure_ascii=False,
        )
    assert '"arguments":{"n":2,"z":[1.5,{"a":"é","b":null}]}' in actual[0].json
    assert json.loads(actual[3].json)["tool_calls"][0]["arguments"] == '{"n": 1} x'
    assert [call["id"] for call in json.loads(actual[5].json)["tool_calls"]] == [
        "f",
        "d",
        "e",
    ]


def test_splits_long_conversation_with_tied_turns_into_parts(spark):
    rows = [(1, i // 500, "user", str(i), None, None) for i in range(2500)]
    parts = (
        build_transcripts(run_link_tool_calls(spark, rows), 1000)
        .orderBy("part")
        .collect()
    )
    message_ids = [
        int(message["content"])
        for part in parts
        for message in json.loads(part.json)["messages"]
    ]
    assert [part.n_messages for part in parts] == [1000, 1000, 500] and sorted(
        message_ids
    ) == list(range(2500))
    assert [i // 500 for i in message_ids] == [i // 500 for i in range(2500)]


def test_empty_input_produces_no_transcripts(spark):
    assert build_transcripts(run_link_tool_calls(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("schema", "valid", "invalid"),
    [
        (
            True,
            ["null", "1"],
            [None, "", "1,2", "1] [2", "{'a': 1}", '{"a": 1, "a": 2}'],
        ),
        (
            {"type": "integer", "minimum": 1, "maximum": 3},
            ["1", "3.0"],
            ["0", "4", "1.5", '"1"', "true", "null"],
        ),
        (
            {"type": ["string", "null"], "maxLength": 2, "pattern": "^a"},
            ['"aé"', "null"],
            ['"abc"', '"b"', "1"],
        ),
        (
            {"enum": ["a", 1, {"x": 1, "y": 2}]},
            ['"a"', "1.0", '{"y": 2, "x": 1}'],
            ['"1"', "[]"],
        ),
        (
            {"items": {"type": "boolean"}, "minItems": 1, "maxItems": 2},
            ["[true]", "5"],
            ["[]", "[null]", "[true, 0]"],
        ),
        (
            {
                "properties": {"a": {"required": ["b"]}},
                "required": ["a"],
                "additionalProperties": False,
            },
            ['{"a": {"b": null}}', '{"a": null}'],
            ["{}", '{"a": {}}', '{"a": 1, "c": 1}'],
        ),
    ],
)
def test_schema_keywords(spark, schema, valid, invalid):
    parsed_col = parse_json_strict(col("text"))
    texts_df = spark.createDataFrame(
        [(text,) for text in valid + invalid], "text string"
    ).coalesce(1)
    actual = [
        row[0]
        for row in texts_df.select(
            parsed_col.isNotNull() & matches_schema(parsed_col, schema)
        ).collect()
    ]
    assert actual == [True] * len(valid) + [False] * len(invalid)


def test_rejects_unsupported_schema_keyword(spark):
    with pytest.raises(ValueError, match="oneOf"):
        matches_schema(col("value"), {"oneOf": []})
