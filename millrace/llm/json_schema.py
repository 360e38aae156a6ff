"""Validate JSON values against the JSON Schema subset used by tool definitions, using built-in Spark expressions."""

import json
import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    forall,
    get,
    length,
    lit,
    map_contains_key,
    map_filter,
    map_values,
    parse_json,
    schema_of_variant,
    size,
    to_json,
    try_parse_json,
    when,
    xxhash64,
)

from millrace.llm.columns import let

_ANNOTATIONS = {"$schema", "title", "description", "default", "examples", "format"}

# Maps each JSON type to a regex for the prefix of Spark's variant type name.
_SPARK_TYPES = {
    "null": "VOID",
    "boolean": "BOOLEAN",
    "number": "BIGINT|DECIMAL|DOUBLE",
    "string": "STRING",
    "array": "ARRAY",
    "object": "OBJECT",
}


def parse_json_strict(text: Column) -> Column:
    """Parse one JSON value as a variant, returning null for malformed input, duplicate keys or trailing content."""
    # Spark's parser ignores trailing content. Wrap the text in an array ending in a checksum to force a full parse.
    wrapped = try_parse_json(
        concat(lit("["), text, lit(","), xxhash64(text).cast("string"), lit("]"))
    )
    return let(
        wrapped.try_cast("array<variant>"),
        lambda pair: when(
            (size(pair) == 2) & (get(pair, 1).try_cast("bigint") == xxhash64(text)),
            pair[0],
        ),
    )


def matches_schema(value: Column, schema: Mapping | bool) -> Column:
    """Check a variant, which must not be SQL null, against ``schema``. Unsupported keywords raise ``ValueError``."""
    if isinstance(schema, bool):
        return lit(schema)
    checks = [
        _check_keyword(value, keyword, schema)
        for keyword in schema
        if keyword not in _ANNOTATIONS
    ]
    return _all(checks)


def _check_keyword(value: Column, keyword: str, schema: Mapping) -> Column:
    constraint = schema[keyword]
    number = value.try_cast("double")
    text = value.try_cast("string")
    items = value.try_cast("array<variant>")
    fields = value.try_cast("map<string,variant>")

    def check_if_type(json_type: str, condition: Column) -> Column:
        return when(_has_type(value, json_type), condition).otherwise(True)

    match keyword:
        case "type":
            type_names = [constraint] if isinstance(constraint, str) else constraint
            return reduce(operator.or_, (_has_type(value, name) for name in type_names))
        case "enum" | "const":
            choices = constraint if keyword == "enum" else [constraint]
            return to_json(value).isin(
                [to_json(parse_json(lit(json.dumps(choice)))) for choice in choices]
            )
        case "minimum":
            return check_if_type("number", number >= constraint)
        case "maximum":
            return check_if_type("number", number <= constraint)
        case "minLength":
            return check_if_type("string", length(text) >= constraint)
        case "maxLength":
            return check_if_type("string", length(text) <= constraint)
        case "pattern":
            return check_if_type("string", text.rlike(constraint))
        case "minItems":
            return check_if_type("array", size(items) >= constraint)
        case "maxItems":
            return check_if_type("array", size(items) <= constraint)
        case "items":
            return check_if_type(
                "array", forall(items, lambda item: matches_schema(item, constraint))
            )
        case "required":
            return check_if_type(
                "object", _all([map_contains_key(fields, name) for name in constraint])
            )
        case "properties":
            checks = [
                fields[name].isNull() | matches_schema(fields[name], spec)
                for name, spec in constraint.items()
            ]
            return check_if_type("object", _all(checks))
        case "additionalProperties":
            additional = map_filter(
                fields, lambda name, _: ~name.isin(list(schema.get("properties", ())))
            )
            return check_if_type(
                "object",
                forall(map_values(additional), lambda v: matches_schema(v, constraint)),
            )
    raise ValueError(f"the schema keyword {keyword!r} is not supported")


def _has_type(value: Column, json_type: str) -> Column:
    if json_type == "integer":
        return when(
            _has_type(value, "number"), value.try_cast("double") % 1 == 0
        ).otherwise(False)
    return schema_of_variant(value).rlike(f"^({_SPARK_TYPES[json_type]})")


def _all(conditions: list[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))
