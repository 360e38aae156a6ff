"""Column expressions shared by the corpus operators."""

import json
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    explode,
    from_json,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    struct,
    xxhash64,
)

# A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: Column | str) -> Column:
    """Return the text as valid UTF-8, replacing null with the empty string."""
    return make_valid_utf8(coalesce(text, lit("")))


def words(text: Column | str) -> Column:
    """Split text into an ordered array of words. Null yields an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)`` with ``value`` evaluated once per row.

    Spark re-evaluates an expression at each reference inside a higher-order function, even once per element.
    Aggregating an empty array binds the initial value to a variable in the finish function, with no allocation.
    """
    return aggregate(array(), value, lambda acc, _: acc, lambda bound: body(bound))


def large_literal(value: list | dict, data_type: str) -> Column:
    """Build a large literal via JSON, so it is sent to the JVM in one call and parsed once by the optimizer."""
    return from_json(lit(json.dumps(value, separators=(",", ":"))), data_type)


def document_key(id_column: str, text_column: str) -> Column:
    """Return a non-null key that sorts by id (nulls last) and distinguishes different texts with the same id."""
    doc_id = col(id_column)
    return struct(
        doc_id.isNull().alias("no_id"),
        doc_id.alias("id"),
        xxhash64(text_column).alias("text_hash"),
    )


def pack_columns(df: DataFrame, **working_columns: Column) -> DataFrame:
    """Nest all input columns in the struct ``row`` to avoid name collisions with the added ``working_columns``."""
    return _select_as(df, [("row", struct("*")), *working_columns.items()])


def unpack_columns(packed: DataFrame, new_columns: dict[str, Column]) -> DataFrame:
    """Restore the columns nested by ``pack_columns``, adding ``new_columns`` as ``withColumns`` would."""
    added = {name.lower(): (name, value) for name, value in new_columns.items()}
    restored = [
        added.pop(name.lower(), (name, col("row")[name]))
        for name in packed.schema["row"].dataType.names
    ]
    return _select_as(packed, [*restored, *added.values()])


def _select_as(df: DataFrame, named_columns: list[tuple[str, Column]]) -> DataFrame:
    """Select with temporary aliases, then rename: inside a lambda, Spark prefers a lateral alias to an input column."""
    prefix = uuid.uuid4().hex
    aliased = [
        value.alias(f"{prefix}_{i}") for i, (_, value) in enumerate(named_columns)
    ]
    return df.select(aliased).toDF(*(name for name, _ in named_columns))


def with_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Add the fields of ``struct_column`` as top-level columns.

    The struct is wrapped in a generator, so it is evaluated once per row however its fields are used or filtered.
    """
    packed = pack_columns(df, result=explode(array(struct_column)))
    return unpack_columns(
        packed,
        {name: col("result")[name] for name in packed.schema["result"].dataType.names},
    )
