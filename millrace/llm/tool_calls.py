"""Format tool-use conversations as canonical JSON, with calls linked to their results and in dependency order.

The input has one row per message: ``conv_id``, an integer ``turn``, ``role``, ``text``, ``tool_calls`` (an array of
``id``, ``name``, ``arguments`` as JSON text, and ``depends_on``, the ids of calls whose results it needs) and, for a
result, ``tool_call_id``. Only built-in expressions are used, and no step needs a whole conversation in a single task.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_position,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    exists,
    explode,
    flatten,
    floor,
    forall,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from millrace.arguments import require_at_least
from millrace.llm.columns import let
from millrace.llm.json_schema import matches_schema, parse_json_strict
from millrace.operators.ordered import balanced_blocks, aggregate_preceding
from millrace.scratch import materialize, temporary_results

_MESSAGE_COLUMNS = ["conv_id", "turn", "role", "text", "tool_calls", "tool_call_id"]
_LAST_TURN = (1 << 63) - 1


def link_tool_calls(messages: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """Return every message with ``conv_id``, a 0-based ``position``, ``role``, ``n_calls``, ``json`` and ``problems``.

    A message's calls are sorted topologically, with ties in input order. Its results come directly after it in the
    same order, regardless of when they arrived. ``tools`` maps each tool to the JSON Schema of its arguments.
    The JSON has sorted keys, no extra whitespace or trailing zeros, and omits a message's null fields.

    Invalid messages are kept, with their validation errors listed in ``problems``: ``malformed_arguments`` (kept as a
    string), ``unknown_tool``, ``invalid_arguments``, ``dependency_cycle`` (such calls sort last),
    ``unknown_dependency`` (matches no call in this or an earlier message), ``duplicate_call`` (the first call with an
    id gets the result), ``missing_result``, ``orphan_result`` and ``duplicate_result`` (the last two keep their turn).

    Rows are deduplicated on all six columns. Null turns sort last, and ties within a turn are broken by a hash. Rows
    with a null ``conv_id`` form one conversation, a null call id matches nothing, and null calls or dependencies are
    skipped. A message that makes calls is never treated as a result. Text is preserved in full, even when empty.
    """
    with temporary_results(messages.sparkSession):
        validated = materialize(_validate_messages(messages, tools), "messages")
        calls = validated.select("message", posexplode("calls").alias("rank", "call"))
        calls = calls.select(
            "*",
            _call_join_key(col("call.id")),
            struct("message", "rank").alias("place"),
        )
        results = validated.filter(col("answers").isNotNull()).select(
            "*", _call_join_key(col("answers"))
        )

        first_calls = (
            calls.filter(col("call.id").isNotNull())
            .groupBy("link")
            .agg(F.min("place").alias("first_call"))
        )
        first_results = results.groupBy("link").agg(
            F.min("message").alias("first_result")
        )
        # The build side of the hash join has one row per id, so it has no hot keys.
        links = materialize(
            first_calls.join(first_results.hint("shuffle_hash"), "link", "left"),
            "call-links",
        )
        links = links.hint("shuffle_hash")

        non_results = validated.filter(col("answers").isNull()).join(
            _call_problems(calls, links), "message", "left"
        )
        keyed = _with_sort_key(
            non_results, col("message"), lit(-1), coalesce("problems", array())
        )
        keyed = materialize(
            keyed.union(_position_results(results, links)),
            "placed-messages",
            outlive_block=True,
        )

    order = ["turn", "tie", "rank"]
    block = balanced_blocks(keyed, *order, only_hot=["conv_id"])
    numbered = aggregate_preceding(
        keyed, ["conv_id"], order, block, position=(F.sum, lit(1))
    ).fillna(0, "position")
    return numbered.select("conv_id", "position", "role", "n_calls", "json", "problems")


def build_transcripts(linked: DataFrame, max_messages: int = 256) -> DataFrame:
    """Aggregate linked messages into one JSON object per conversation, ``{"messages": [...]}``, with their counts.

    A conversation longer than ``max_messages`` is split across rows, numbered by a 0-based ``part``.
    """
    require_at_least(1, max_messages=max_messages)
    sorted_json = sort_array(collect_list(struct("position", "json")))["json"]
    return linked.groupBy(
        "conv_id", floor(col("position") / max_messages).alias("part")
    ).agg(
        count("*").alias("n_messages"),
        F.sum("n_calls").alias("n_calls"),
        sort_array(array_distinct(flatten(collect_set("problems")))).alias("problems"),
        concat(lit('{"messages":['), concat_ws(",", sorted_json), lit("]}")).alias(
            "json"
        ),
    )


def _validate_messages(messages: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """Run the per-message steps: sort and validate each message's calls, and serialize it to JSON."""
    turn = coalesce(col("turn").cast("bigint"), lit(_LAST_TURN))
    key = struct(
        "conv_id",
        turn.alias("turn"),
        xxhash64(to_json(struct(*_MESSAGE_COLUMNS))).alias("tie"),
    )
    input_calls = coalesce(array_compact("tool_calls"), array())
    validated_calls = transform(
        let(input_calls, _topological_order), lambda call: _validate_call(call, tools)
    )
    rows = (
        messages.select(_MESSAGE_COLUMNS)
        .distinct()
        .withColumn("calls", explode(array(validated_calls)))
    )

    has_calls = size("calls") > 0
    output_calls = when(has_calls, col("calls.written")).alias("tool_calls")
    payload = struct(col("text").alias("content"), "role", "tool_call_id", output_calls)
    return rows.select(
        key.alias("message"),
        "role",
        transform("calls", lambda call: call.dropFields("written")).alias("calls"),
        when(~has_calls, col("tool_call_id")).alias("answers"),
        to_json(payload, {"ignoreNullFields": "true"}).alias("json"),
    )


def _topological_order(calls: Column) -> Column:
    """Sort a message's calls by ``level``, their dependency depth, which is null in or downstream of a cycle.

    ``outside`` lists a call's dependencies that are not in the message.
    """

    def dep_ids(call: Column) -> Column:
        return coalesce(array_compact(call["depends_on"]), array())

    def dep_indices(call: Column) -> Column:
        indices = transform(
            dep_ids(call),
            lambda dep_id: array_position(calls["id"], dep_id).cast("int") - 1,
        )
        return array_remove(indices, -1)

    def compute_levels(deps: Column) -> Column:
        def assign_level(levels: Column, level: Column) -> Column:
            def resolve(current: Column, i: Column) -> Column:
                return coalesce(
                    current,
                    when(forall(deps[i], lambda dep: levels[dep].isNotNull()), level),
                )

            has_converged = (level > 0) & ~exists(
                levels, lambda current: current.eqNullSafe(level - 1)
            )
            return when(has_converged, levels).otherwise(transform(levels, resolve))

        initial_levels = transform(deps, lambda _: lit(None).cast("int"))
        return aggregate(transform(deps, lambda _, i: i), initial_levels, assign_level)

    def sort_key(level: Column, i: Column) -> Column:
        return struct(
            level.isNull().alias("is_cyclic"), level.alias("level"), i.alias("listed")
        )

    def annotate_call(key: Column) -> Column:
        call = calls[key["listed"]]
        return call.withField("level", key["level"]).withField(
            "outside", array_except(dep_ids(call), calls["id"])
        )

    return transform(
        sort_array(
            transform(let(transform(calls, dep_indices), compute_levels), sort_key)
        ),
        annotate_call,
    )


def _validate_call(call: Column, tools: Mapping[str, Mapping]) -> Column:
    def validate(arguments: Column) -> Column:
        error = when(arguments.isNull(), "malformed_arguments")
        for name, schema in tools.items():
            error = error.when(
                call["name"] == name,
                when(~matches_schema(arguments, schema), "invalid_arguments"),
            )
        errors = array(
            error.otherwise("unknown_tool"),
            when(call["level"].isNull(), "dependency_cycle"),
        )
        value = coalesce(arguments, call["arguments"].try_cast("variant"))
        return struct(
            call["id"].alias("id"),
            call["outside"].alias("outside"),
            array_compact(errors).alias("faults"),
            struct(
                value.alias("arguments"),
                call["id"].alias("id"),
                call["name"].alias("name"),
            ).alias("written"),
        )

    return let(parse_json_strict(call["arguments"]), validate)


def _call_join_key(call_id: Column) -> Column:
    """Return the join key of a call. It is a struct so that rows with a null ``conv_id`` still match."""
    return struct(col("message.conv_id").alias("conv_id"), call_id.alias("id")).alias(
        "link"
    )


def _call_problems(calls: DataFrame, links: DataFrame) -> DataFrame:
    """Return the ``problems`` of each message with at least one invalid call."""
    link_error = when(col("first_call") != col("place"), "duplicate_call")
    link_error = link_error.when(col("first_result").isNull(), "missing_result")
    # Avoid array_append: its generated code can reuse the previous row's string when the current value is null.
    errors = concat("call.faults", array(link_error))
    call_errors = calls.join(links, "link", "left").select("message", explode(errors))

    deps = calls.select("message", explode("call.outside").alias("id")).select(
        "message", _call_join_key(col("id"))
    )
    is_resolved = coalesce(col("first_call.message") < col("message"), lit(False))
    dep_errors = (
        deps.join(links, "link", "left")
        .filter(~is_resolved)
        .select("message", lit("unknown_dependency"))
    )
    problems = (
        call_errors.union(dep_errors)
        .toDF("message", "problem")
        .dropna(subset="problem")
    )
    return problems.groupBy("message").agg(
        sort_array(collect_set("problem")).alias("problems")
    )


def _position_results(results: DataFrame, links: DataFrame) -> DataFrame:
    is_linked = col("first_result") == col("message")
    error = when(col("first_call").isNull(), "orphan_result").when(
        ~is_linked, "duplicate_result"
    )
    message_key = when(is_linked, col("first_call.message")).otherwise(col("message"))
    rank = when(is_linked, col("first_call.rank")).otherwise(-1)
    return _with_sort_key(
        results.join(links, "link", "left"),
        message_key,
        rank,
        array_compact(array(error)),
    )


def _with_sort_key(
    rows: DataFrame, message_key: Column, rank: Column, problems: Column
) -> DataFrame:
    """Add a sort key that orders rows at ``message_key``, or directly after it if ``rank`` is 0 or more."""
    key_columns = [message_key[name].alias(name) for name in ("conv_id", "turn", "tie")]
    n_calls = size("calls").alias("n_calls")
    return rows.select(
        *key_columns,
        rank.alias("rank"),
        "role",
        n_calls,
        "json",
        problems.alias("problems")
    )
